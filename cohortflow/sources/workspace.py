"""Where jobs keep snapshots, checkpoints and stream progress.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the
session must set it. Only a local-mode session without the setting gets a
fresh scratch folder, which is then also made its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; ``DataFrame.checkpoint`` is pointed at it too."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cohortflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/cohortflow/{purpose}-{uuid.uuid4().hex[:12]}"
