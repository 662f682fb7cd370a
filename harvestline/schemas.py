"""Fixed schemas of the stored tables and of the intermediate frames.

Every table is read with an explicit schema, never an inferred one, so a
missing or renamed column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()
BIN = T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The download ledger: one row per landed file. Its six columns are the
# agreement between the writer (a run) and every reader (skip check, audits).
LEDGER = _struct(
    ("url", S),
    ("display_name", S),
    ("source", S),
    ("downloaded_at", TS),
    ("filename", S),
    ("datasource", S),
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Records of the newest run, before they are merged into the ledger.
LEDGER_INCOMING = _struct(*[(f.name, f.dataType) for f in LEDGER.fields], ("member_pos", I))

DATASOURCES = _struct(
    ("datasource", S),
    ("base_url", S),
    ("enabled", B),
    ("publisher", S),
    ("added_at", TS),
)

LISTING_SNAPSHOTS = _struct(
    ("snapshot_id", L),
    ("page_id", L),
    ("datasource", S),
    ("url", S),
    ("status", I),
    ("html", S),
    ("fetched_at", TS),
    ("error", S),
)

FILE_RESPONSES = _struct(
    ("response_id", L),
    ("url", S),
    ("datasource", S),
    ("requested_at", TS),
    ("attempt", I),
    ("status", I),
    ("location", S),
    ("content_type", S),
    ("content_length", L),
    ("elapsed_ms", I),
    ("body", BIN),
    ("error", S),
)

# Answers to a run's requests, for listing pages and files alike, redirects followed.
SITE_RESPONSES = _struct(
    ("response_id", L),
    ("url", S),
    ("requested_at", TS),
    ("status", I),
    ("content_type", S),
    ("content_length", L),
    ("body", BIN),
    ("error", S),
)

OBJECT_INVENTORY = _struct(
    ("object_key", S),
    ("size", L),
    ("etag", S),
    ("sha256", S),
    ("last_modified", TS),
    ("storage_class", S),
)

# Ledger rows written by an older tool, under other column names.
LEGACY_LEDGER = _struct(
    ("link", S),
    ("display_name", S),
    ("downloaded_at", TS),
    ("file_name", S),
    ("database", S),
)

TABLES: dict[str, T.StructType] = {
    "datasources": DATASOURCES,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "file_responses": FILE_RESPONSES,
    "site_responses": SITE_RESPONSES,
    "download_ledger": LEDGER,
    "ledger_incoming": LEDGER_INCOMING,
    "object_inventory": OBJECT_INVENTORY,
    "legacy_ledger": LEGACY_LEDGER,
}

# Output of the ZIP directory reader (one row per entry, or one error row).
MEMBER_LISTING = _struct(
    ("member_pos", I),
    ("member", S),
    ("size", L),
    ("error", S),
)

# Output of a fetch: one row per requested URL.
FETCH_RESULT = _struct(
    ("status", I),
    ("final_url", S),
    ("path", S),
    ("size", L),
    ("sha256", S),
    ("attempts", I),
    ("error", S),
)


def arrow_schema(schema: T.StructType):
    """The Arrow schema of a Spark schema of flat columns, for ``mapInArrow`` outputs."""
    import pyarrow as pa

    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
        T.BooleanType: pa.bool_(),
    }

    def arrow(dtype: T.DataType):
        for cls, value in mapping.items():
            if isinstance(dtype, cls):
                return value
        raise TypeError(f"unsupported column type {dtype}")

    return pa.schema([(f.name, arrow(f.dataType)) for f in schema.fields])


def ddl(schema: T.StructType) -> str:
    """DDL string of a schema, for ``mapInArrow`` and stream readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
