import pytest
from pyspark.sql import functions as F

from tarmac.llm import fixity


@pytest.fixture(scope="module")
def records(spark):
    # Invented pages; some have no id, address or content, and one repeats.
    rows = [(i, f"http://example.com/{i}", f"<p>{'word ' * (i % 90)}</p>") for i in range(3000)]
    rows += [(None, None, "x"), (5000, None, None), (7, "http://example.com/7", "again"), (7, "http://example.com/7", "again")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return fixity.archive_records(table)


def test_offsets_follow_lengths(records):
    by_archive = {}
    for r in sorted(records.collect(), key=lambda r: (r["archive"], r["offset"])):
        assert r["offset"] == by_archive.get(r["archive"], 0)
        by_archive[r["archive"]] = r["offset"] + r["length"]


@pytest.mark.parametrize("span", [fixity.RANGE_BYTES, 500])
def test_finds_exactly_the_damaged_records(records, monkeypatch, span):
    monkeypatch.setattr(fixity, "RANGE_BYTES", span)
    changed = F.when(F.col("page_id").isin(3, 2999), F.lit("0" * 64)).otherwise(F.col("digest"))
    replica = records.withColumn("digest", changed).where("page_id is null or page_id != 1500")
    extra = records.where("page_id = 10").withColumns({"archive": F.lit(99).cast("bigint")})
    found = {(r["page_id"], r["damage"]) for r in fixity.audit(records, replica.unionByName(extra)).collect()}
    assert found == {(3, "changed"), (2999, "changed"), (1500, "missing"), (10, "extra")}


def test_lost_and_truncated_records_leave_later_ones_sound(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 5000)
    # Invented pages, damaged before the archives are laid out.
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://example.com/', id) as url",
                                         "repeat('word ', cast(id % 90 as int)) as html")
    cut = F.when(F.col("page_id") == 700, F.lit("word")).otherwise(F.col("html"))
    replica = fixity.archive_records(pages.where("page_id != 20").withColumn("html", cut))
    found = fixity.audit(fixity.archive_records(pages.where("page_id != 2100")), replica).collect()
    assert {(r["page_id"], r["damage"]) for r in found} == {(20, "missing"), (700, "changed"), (2100, "extra")}
    assert len(found) == 3


def test_equal_and_empty_replicas(records):
    assert fixity.audit(records, records).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0
