"""Files of any store that Spark reaches: looking, moving safely, removing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolved(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolved(spark, path)
    return fs.exists(p)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, p = _resolved(spark, pattern)
    return [str(found.getPath().toString()) for found in fs.globStatus(p) or []]


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made in this run."""
    fs, p = _resolved(spark, path)
    fs.delete(p, True)


def claim(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder that holds files to a name that nothing has yet; false, and no change, if the name is taken.

    Of several callers at once, one succeeds.
    """
    fs, src = _resolved(spark, source)
    _, dst = _resolved(spark, target)
    jvm = spark.sparkContext._jvm
    try:
        if fs.getScheme() == "file":  # Hadoop's own local rename looks first and moves later
            path = lambda p: jvm.java.nio.file.Path.of(fs.makeQualified(p).toUri())
            jvm.java.nio.file.Files.move(path(src), path(dst), spark.sparkContext._gateway.new_array(jvm.java.nio.file.CopyOption, 0))
        else:
            none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(fs.makeQualified(src), fs.makeQualified(dst), none)
        return True
    except Py4JJavaError:
        if fs.exists(dst):
            return False
        raise


def _moved(fs, source, target) -> bool:
    """Whether a move was made; stores report a failure by an exception or by returning false."""
    try:
        return bool(fs.rename(source, target))
    except Py4JJavaError:
        return False


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``; a file already there stays until the new one is in place.

    Raises OSError if the move fails. Then the old file is back at its place
    and the new one still where it was.
    """
    fs, src = _resolved(spark, source)
    _, dst = _resolved(spark, target)
    fs.mkdirs(dst.getParent())
    aside = None
    if fs.exists(dst):
        _, aside = _resolved(spark, f"{target.rpartition('/')[0]}/_replaced_{target.rpartition('/')[2]}")
        if not _moved(fs, dst, aside):
            raise OSError(f"{target} cannot be replaced")
    if not _moved(fs, src, dst):
        if aside is not None:
            fs.rename(aside, dst)
        raise OSError(f"{source} cannot be moved to {target}")
    if aside is not None:
        fs.delete(aside, False)


def replace_all(spark: SparkSession, moves: list[tuple[str, str]], at_once: int = 32) -> None:
    """Make many moves, several at once, as each mostly waits for the store; raises if any fails."""
    with ThreadPoolExecutor(at_once) as pool:
        for _ in pool.map(lambda move: replace(spark, *move), moves):
            pass
