import time

import pyarrow as pa
import pytest

from tickwise.llm import jaccard, language, packing
from tickwise.llm.store import BATCH_BYTES, CLEANUP, saved


def _shuffled(spark):
    """Files of shuffled rows that are still on disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}


def test_saved_tables_leave_no_shuffled_rows(spark):
    usual, before = spark.conf.get(CLEANUP), _shuffled(spark)
    table = saved(spark.range(1000).selectExpr("id % 10 as part").groupBy("part").count(), "counts")
    until = time.time() + 20  # Spark removes them in the background
    while _shuffled(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffled(spark) - before
    assert spark.conf.get(CLEANUP) == usual and table.count() == 10


@pytest.mark.parametrize("operator", [
    lambda docs, tokenizer: language.learn_languages(docs),
    lambda docs, tokenizer: language.predict_languages(docs, language.LanguageModel([], None, None, None)),
    lambda docs, tokenizer: jaccard.near_duplicates(docs),
    lambda docs, tokenizer: packing.token_pieces(docs, tokenizer, 2),
], ids=["learn_languages", "predict_languages", "near_duplicates", "token_pieces"])
def test_long_texts_reach_python_in_small_batches(spark, no_docs, tokenizer, operator):
    spark.conf.unset(BATCH_BYTES)
    operator(no_docs, tokenizer)
    texts = spark.range(0, 60, 1, 1).selectExpr("repeat(cast(id % 10 as string), 500000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    found = texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 60 and max(r["bytes"] for r in found) < 4_000_000
