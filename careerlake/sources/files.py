"""Small files and folder listings on whatever storage Spark is set up to reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop knows them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it doesn't exist.  Any other fault is raised."""
    path, system = _at(spark, folder)
    return sorted(entry.getPath().getName() for entry in system.listStatus(path)) if system.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def publish_text(spark: SparkSession, draft: str, path: str, text: str) -> bool:
    """Write a small text file whole or not at all; false if there already is one.

    The text is written to ``draft``, a path of its own, and then renamed.
    """
    jvm = spark.sparkContext._jvm
    at, system = _at(spark, draft)
    out = system.create(at, False)
    out.write(bytearray(text.encode()))
    out.close()
    target, _ = _at(spark, path)
    system.mkdirs(target.getParent())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration()) \
            .rename(system.makeQualified(at), system.makeQualified(target), options)
    except Exception as fault:
        if "FileAlreadyExistsException" in str(fault):
            return False
        raise
    return True
