import numpy as np
import pyarrow as pa

from clickloom.llm.parcels import TEXT_SCHEMA, Buckets, deserialize_bucket
from clickloom.llm.workers import ship_package
from tests.llm.samples import collect_by_id, make_docs_df


def test_multi_stage_shuffle_routes_records_to_correct_bucket(spark):
    ship_package(spark)
    texts = {n: f"text {n}" for n in range(300)}
    buckets = Buckets(11, fan_out=3)

    def deserialize_with_bucket_id(key, payloads):
        records = deserialize_bucket(payloads, TEXT_SCHEMA)
        bucket_ids = np.full(len(records), key[0].as_py())
        return pa.table(
            {
                "doc_id": records["doc_id"],
                "text": records["text"].cast(pa.string()),
                "bucket": bucket_ids,
            }
        )

    bucketed = buckets.deal_texts(make_docs_df(spark, texts).select("doc_id", "text"))
    result = collect_by_id(
        bucketed.applyInArrow(
            deserialize_with_bucket_id, "doc_id long, text string, bucket long"
        ),
        "text",
        "bucket",
    )
    assert result == dict(
        zip(texts, zip(texts.values(), buckets.of(np.array(list(texts)))))
    )
