"""Session helpers: the shared work folder and the size-checked broadcast."""

from __future__ import annotations

import contextlib
import io

from tradelake.operators.sizing import broadcast_if_bounded, has_at_most
from tradelake.session import checkpoint_root, new_work_dir


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = new_work_dir(spark, "ingest"), new_work_dir(spark, "ingest")
    assert a != b and a.startswith(root + "/ingest-") and b.startswith(root + "/ingest-")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(3).withColumnRenamed("id", "k")
    assert has_at_most(small, 3) and not has_at_most(small, 2)
    hinted = big.join(broadcast_if_bounded(small, 3), "k")
    assert "BroadcastHashJoin" in _plan(hinted)
    assert broadcast_if_bounded(small, 2) is small
    assert broadcast_if_bounded(small, 10, small=False) is small
