"""Streaming jobs: the final tables equal the batch jobs, across batches, restarts and replays."""

import os
import shutil
import threading

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

CONFIG = ("topic_runs", "stopword_lines", "lexicon_lines", "emoji_aliases")


def _land(src_folder, landing, table, parts, sort_key, take=None, topics=None):
    """Split a table, or its rows of some ``topics``, into ordered part files under ``landing/<table>.parquet/``; land parts ``take``."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"), filters=[("topic", "in", topics)] if topics else None)
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_key, "ascending")]))
    size = -(-t.num_rows // parts)
    out = os.path.join(landing, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    for i in take if take is not None else range(parts):
        pq.write_table(t.slice(i * size, size), os.path.join(out, f"part-{i:03d}.parquet"))


def _config(src_folder, landing):
    for name in CONFIG:
        shutil.copy(os.path.join(src_folder, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_profile_upsert_any_order(spark, data_root):
    from postlens.operators import profiles as PR
    from postlens.sources.tables import read_table

    prof = read_table(spark, os.path.join(data_root, "sf0.01"), "profiles")
    a, b = prof.randomSplit([0.5, 0.5], seed=3)
    ab = PR.upsert_profiles(PR.upsert_profiles(None, a), b)
    ba = PR.upsert_profiles(PR.upsert_profiles(None, b), a)
    assert _rows(ab) == _rows(ba) == _rows(PR.merge_profiles(prof))
