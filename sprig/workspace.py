"""Where jobs that write intermediate or output tables put them.

On a cluster the only safe place for intermediate data is shared storage. The
session names it in ``spark.checkpoint.dir`` (the same folder ``checkpoint()``
uses); a job that needs a scratch folder takes a fresh sub-folder of it. When
that setting is empty and Spark runs in local mode (tests, a laptop), a fresh
local folder is made and registered as the checkpoint folder. On a cluster
without the setting we refuse rather than write to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, setting one in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return shared_folder(root.rstrip("/"), sc.master)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; jobs that write intermediate tables need a "
            "shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="sprig-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def shared_folder(root: str, master: str) -> str:
    """``root``, unless it is a folder of one machine (``file:``) and ``master`` runs several."""
    if root.startswith("file:") and not master.startswith("local"):
        raise RuntimeError(f"{_CONF_KEY} is {root}, which other machines do not see; name a shared folder")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder, unique to this call."""
    path = f"{checkpoint_root(spark)}/sprig-work/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def clear_scratch(spark: SparkSession) -> int:
    """Remove the scratch folders made since the program began or last called this.

    Call it once the results that read them are stored elsewhere. Returns how many
    folders were removed; those of other runs are never touched.
    """
    jvm, removed = spark.sparkContext._jvm, 0
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def session_apart(spark: SparkSession) -> SparkSession:
    """A new session with this one's settings, for work that leaves marks on its session.

    Observed metrics are such work: afterwards a session holds an object that cannot be
    sent to tasks, and neither can fitted models that refer to the session.
    """
    apart = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            apart.conf.set(name, value)
    return apart


def job_session(app_name: str) -> SparkSession:
    """The session for a command-line job: the submitted configuration, web UI off."""
    return SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").getOrCreate()
