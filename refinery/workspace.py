"""Where jobs keep the layers, models and checkpoints they write.

Jobs write into a folder under the shared location the cluster names in
``spark.checkpoint.dir``.  That folder must be visible to every executor
(HDFS, S3, a shared mount); a machine-local folder is accepted only when
Spark runs in local mode.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="refinery-checkpoints-"))
    return sc.getCheckpointDir()


def lasting_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, which all sessions share; else this session's own."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return join(checkpoint_root(spark), "refinery", f"{job}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path segments onto a path or URI without touching its scheme."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def _normalised(path: str) -> tuple[str, str, str]:
    parsed = urlparse(path)
    scheme = parsed.scheme or "file"
    if len(scheme) == 1:  # a Windows drive letter, not a scheme
        scheme, body = "file", path
    else:
        body = parsed.path if parsed.scheme else path
    return scheme, parsed.netloc, posixpath.normpath("/" + body.lstrip("/"))


def contains(outer: str, inner: str) -> bool:
    """True when ``inner`` is ``outer`` itself or lies below it."""
    s1, n1, p1 = _normalised(outer)
    s2, n2, p2 = _normalised(inner)
    if (s1, n1) != (s2, n2):
        return False
    return p2 == p1 or p2.startswith(p1.rstrip("/") + "/")
