import zstandard
from pyspark.sql import functions as F

from tarmac.llm.arrays import packed_text


def test_packed_texts_unpack_to_the_same_bytes(spark):
    # Made-up texts: missing, empty, with characters of several bytes, and a long one.
    texts = [None, "", "a", "Käse 東京 \U0001f600", "x\ny " * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts * 3)), "id bigint, text string").repartition(2)
    found = rows.select("id", packed_text(F.col("text")).alias("packed")).collect()
    assert len(found) == 15
    for r in found:
        assert zstandard.decompress(r["packed"]).decode() == (texts[r["id"] % 5] or "")
