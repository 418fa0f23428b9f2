"""File-system calls through Hadoop's FileSystem API, so paths may be HDFS, object stores or local."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder``."""
    fs, p, _ = _fs_and_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging areas only)."""
    fs, p, _ = _fs_and_path(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder to a path where nothing is."""
    fs, p, jvm = _fs_and_path(spark, src)
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def move_files(spark: SparkSession, src: str, dst: str) -> None:
    """Move the data files in and below ``src`` to the same places below ``dst``."""
    fs, s, jvm = _fs_and_path(spark, src)
    root, files = fs.makeQualified(s).toUri(), fs.listFiles(s, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            target = jvm.org.apache.hadoop.fs.Path(dst, root.relativize(file.toUri()).getPath())
            fs.mkdirs(target.getParent())
            rename(spark, file.toString(), target.toString())


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file to a path where nothing is; readers see it only when it's complete."""
    source_fs, s, jvm = _fs_and_path(spark, src)
    target_fs, d, _ = _fs_and_path(spark, dst)
    part = jvm.org.apache.hadoop.fs.Path(d.getParent(), f".{d.getName()}.part")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not (jvm.org.apache.hadoop.fs.FileUtil.copy(source_fs, s, target_fs, part, False, conf) and target_fs.rename(part, d)):
        raise OSError(f"could not copy {src} to {dst}")


def siblings(spark: SparkSession, path: str, mark: str) -> list[str]:
    """What follows ``<path><mark>`` in the names of the folders beside ``path``."""
    fs, p, _ = _fs_and_path(spark, path.rstrip("/"))
    start = p.getName() + mark
    if not fs.exists(p.getParent()):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p.getParent())]
    return sorted(n[len(start):] for n in names if n.startswith(start))


def publish_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename that replaces an earlier ``dst`` (atomic on HDFS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    d = jvm.org.apache.hadoop.fs.Path(dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.mkdir(d.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    context.rename(jvm.org.apache.hadoop.fs.Path(src), d, options)
