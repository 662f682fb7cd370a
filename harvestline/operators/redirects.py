"""Redirect chains among file URLs: where each chain ends, and which URLs loop.

Each URL has at most one redirect edge (its newest redirect response), so the
edges form a functional graph. Chains are followed by pointer doubling: after
round ``r`` every URL knows the node ``2**r`` hops ahead, so a chain of any
length resolves in ``log2(edges)`` rounds, each one distributed join. A URL
whose walk never reaches a URL without an edge is on, or leads into, a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions.paths import REDIRECT_STATUSES, redirect_target
from harvestline.operators.common import materialize, pick_per_key


def redirect_edges(responses: DataFrame) -> DataFrame:
    """``(url, target)``: per URL its newest redirect response with a Location, made absolute."""
    redirects = responses.where(F.col("status").isin(*REDIRECT_STATUSES) & F.col("location").isNotNull())
    newest = pick_per_key(
        redirects.select("url", "requested_at", "response_id", "location"),
        ["url"],
        order=["requested_at", "response_id"],
        values=["location"],
    )
    return newest.select("url", redirect_target(F.col("url"), F.col("location")).alias("target"))


def _walk(edges: DataFrame, until_cycles_covered: bool = False) -> DataFrame:
    """Follow every chain ``2**rounds`` hops with doubling.

    State per URL: ``ptr`` (node reached), ``hops`` (edges followed), ``done``
    (``ptr`` has no edge), ``lo`` (least URL seen on the way, target included).

    Chains are contiguous: if a round resolves no new URL, no unresolved URL
    can reach an end, so the rest loop and the walk stops early. Describing the
    cycles themselves needs every walk to have gone round its whole cycle, so
    ``until_cycles_covered`` runs the full ``log2(edges)`` rounds.
    """
    edges = materialize(edges)
    n = edges.count()
    sources = edges.select(F.col("url").alias("__src"))
    state = (
        edges.join(sources, edges["target"] == sources["__src"], "left")
        .select(
            "url",
            F.col("target").alias("ptr"),
            F.lit(1).alias("hops"),
            F.col("__src").isNull().alias("done"),
            F.least("url", "target").alias("lo"),
        )
    )
    state = materialize(state)
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    n_done = state.where(F.col("done")).count()
    for _ in range(rounds):
        if n_done == n:
            break
        ahead = state.select(
            F.col("url").alias("__at"),
            F.col("ptr").alias("__ptr"),
            F.col("hops").alias("__hops"),
            F.col("done").alias("__done"),
            F.col("lo").alias("__lo"),
        )
        moved = state.join(ahead, (~state["done"]) & (state["ptr"] == ahead["__at"]), "left")
        state = materialize(
            moved.select(
                "url",
                F.when(F.col("__at").isNotNull(), F.col("__ptr")).otherwise(F.col("ptr")).alias("ptr"),
                (F.col("hops") + F.coalesce(F.col("__hops"), F.lit(0))).alias("hops"),
                F.when(F.col("__at").isNotNull(), F.col("__done")).otherwise(F.col("done")).alias("done"),
                F.least("lo", F.coalesce("__lo", "lo")).alias("lo"),
            )
        )
        now_done = state.where(F.col("done")).count()
        if now_done == n_done and not until_cycles_covered:
            break
        n_done = now_done
    return state


def redirect_resolution(responses: DataFrame) -> DataFrame:
    """Per redirected URL, the final URL its chain reaches and the hops taken; loops get NULLs."""
    return chain_ends(redirect_edges(responses))


def chain_ends(edges: DataFrame) -> DataFrame:
    """``url, final_url, hops, loop`` for every URL of ``edges`` (``url, target``, one row per URL)."""
    state = _walk(edges)
    return state.select(
        "url",
        F.when(F.col("done"), F.col("ptr")).alias("final_url"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("done")).alias("loop"),
    )


def redirect_loops(responses: DataFrame) -> DataFrame:
    """Each URL on a redirect cycle with the sorted members of its cycle.

    After enough doubling rounds every looping walk sits on its cycle, so the
    nodes reached (``ptr``) are exactly the cycle nodes; walking from one of
    them covers its whole cycle, so ``lo`` names the cycle.
    """
    state = _walk(redirect_edges(responses), until_cycles_covered=True)
    looping = state.where(~F.col("done"))
    on_cycle = looping.select(F.col("ptr").alias("url")).distinct()
    members = looping.join(on_cycle, "url", "left_semi").select("url", F.col("lo").alias("cycle"))
    cycles = members.groupBy("cycle").agg(F.array_sort(F.collect_list("url")).alias("cycle_urls"))
    return members.join(cycles, "cycle").select(
        "url", F.size("cycle_urls").cast("int").alias("cycle_len"), "cycle_urls"
    )
