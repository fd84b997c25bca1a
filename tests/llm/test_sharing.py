import pyarrow as pa
from pyspark.sql import functions as F

from playmart.llm.sharing import limit_arrow_batches


def test_long_texts_reach_python_in_small_batches(spark):
    limit_arrow_batches(spark)
    large_texts_df = spark.range(0, 30, 1, 1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )

    def get_batch_sizes(batches):
        yield from (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    batch_size_udf = F.arrow_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "bigint"
    )
    for batch_sizes_df in (
        large_texts_df.mapInArrow(get_batch_sizes, "rows bigint"),
        large_texts_df.select(batch_size_udf("text")),
    ):
        assert max(batch_sizes_df.collect())[0] < 10
