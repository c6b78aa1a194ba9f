"""All stages of the pipeline over stored documents with planted ones, made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from trailmark.llm.corpus import read_documents


def test_documents_come_out_clean_and_packed(spark, documents):
    source, data = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="corpus-")
    docs = read_documents(spark, source)
    story = "The ferry left the harbour at dawn with {} crates of oranges, two bicycles and a very patient dog named after a river."
    planted = [f"{story.format(7)} Write to mary.example@mail.example.org for the timetable.", story.format(12), story.format(12), None, ""]
    first = 10_000_000
    new = documents(planted, first_id=first, source="harbour").select(*(F.col(f.name).cast(f.dataType) if f.name in ("doc_id", "text", "lang", "source", "n_chars")
                                                                        else F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema.fields))
    docs.unionByName(new).write.parquet(f"{data}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{data}/labels.parquet")
    rows = corpus_pipeline.run(spark, data).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) and {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()} | {first + i for i in range(5)}
    text = {r["doc_id"]: r["text"] for r in rows}
    assert "[EMAIL]" in text[first] and "mary" not in text[first] and "patient dog" in text[first]
    assert text[first + 1] == planted[1] and first + 2 not in text  # One of two copies stays.
    assert first + 4 not in text or first + 3 not in text  # Null and empty texts are copies too.
    assert all(0 <= r["n_tokens"] <= r["padded_tokens"] and r["position"] >= 0 for r in rows)
    assert len({(r["bucket_id"], r["batch_id"], r["position"]) for r in rows}) == len(rows)
    assert len(rows) > docs.count() / 2
