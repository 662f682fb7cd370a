"""Archive entries larger than what is held in memory at once."""

from __future__ import annotations

import hashlib
import io
import zipfile

from harvestline.operators import landing as LD


def test_entries_of_any_size_are_hashed_and_written_in_pieces(spark, scratch_dir):
    block = bytes(1 << 20)
    sizes = {"data/vast.csv": 1025, "data/large.csv": 20}
    packed, digests = io.BytesIO(), []
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, blocks in sizes.items():
            digest = hashlib.sha256()
            with archive.open(name, "w", force_zip64=True) as entry:
                for _ in range(blocks):
                    entry.write(block)
                    digest.update(block)
            digests.append(digest.hexdigest())
    row = (1, "https://files.example/a.zip", "releases", packed.getvalue())
    payloads = spark.createDataFrame([row], "response_id bigint, url string, datasource string, body binary")
    found = LD.candidate_objects(payloads)
    got = [(r["size"], r["sha256"], r["error"]) for r in found.orderBy("member_pos").collect()]
    assert got == [(n << 20, d, None) for n, d in zip(sizes.values(), digests)]
    plan = spark.createDataFrame([(1, 1, "raw/large.csv")], "response_id bigint, member_pos int, object_key string")
    written = LD.write_objects(payloads, plan, scratch_dir).collect()
    assert [(r["written"], r["written_size"], r["written_sha256"]) for r in written] == [("written", 20 << 20, digests[1])]
