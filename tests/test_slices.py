from fixtures import edge_lines
from tillroll.functions import slices
from tillroll.operators.cleaning import deduplicate, raw_lines


def test_no_task_deduplicates_a_long_block_alone(spark, scratch, monkeypatch):
    edge_lines(spark).coalesce(1).write.parquet(f"{scratch}/lines")
    raw = raw_lines(spark.read.parquet(f"{scratch}/lines"))
    whole = deduplicate(raw)
    monkeypatch.setattr(slices, "ROWS_A_TASK", 4)
    divided = deduplicate(raw)
    assert whole.count() == 14 and sorted(map(str, divided.collect())) == sorted(map(str, whole.collect()))
    dealt = slices.in_slices(raw, raw.columns)
    assert raw.rdd.getNumPartitions() == 1 and dealt.rdd.getNumPartitions() == 4
    assert max(map(len, dealt.rdd.glom().collect())) < 15
    assert divided._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 4
