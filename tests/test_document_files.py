"""Documents as single files, on a file system that can concatenate."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingspark.sinks import writers

# Local files with the concatenation that they usually lack.
JOINING = """
public class JoiningFileSystem extends org.apache.hadoop.fs.RawLocalFileSystem {
    public void concat(org.apache.hadoop.fs.Path target, org.apache.hadoop.fs.Path[] parts) throws java.io.IOException {
        java.io.OutputStream out = append(target, 4096, null);
        for (int n = 0; n < parts.length; n++) {
            out.write(java.nio.file.Files.readAllBytes(pathToFile(parts[n]).toPath()));
            delete(parts[n], false);
        }
        out.close();
    }
}
"""


def test_each_document_becomes_one_file(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") % 2).alias("document"), "id", F.concat(F.lit("line "), "id").alias("text"))
    writers.write_documents(rows, str(tmp_path), ["document"], ["id"], partitions=7)
    parts = lambda n: sorted((tmp_path / f"document={n}").glob("part-*"))
    assert len(parts(0)) > 1 and len(parts(1)) > 1  # plain local files can't be joined

    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(JOINING)
    conf = spark._jsc.hadoopConfiguration()
    usual = conf.getClassLoader()
    conf.setClassLoader(compiler.getClassLoader())
    conf.set("fs.file.impl", "JoiningFileSystem")
    conf.set("fs.file.impl.disable.cache", "true")
    try:
        assert writers.join_parts(spark, str(tmp_path))
        assert writers.join_parts(spark, str(tmp_path))  # nothing is left to join
    finally:
        conf.unset("fs.file.impl")
        conf.unset("fs.file.impl.disable.cache")
        conf.setClassLoader(usual)
    for n in (0, 1):
        (only,) = parts(n)
        assert only.read_text().splitlines() == [f"line {i}" for i in range(n, 4000, 2)]
