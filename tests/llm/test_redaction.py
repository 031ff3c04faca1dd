"""Personal data, made up here, is found in texts of any length."""

import re
import time

from larder.llm.queries import PERSONAL_DATA, token_counts_after_redaction


def test_addresses_are_found_and_long_unbroken_text_is_fast(spark, tmp_path):
    email = re.compile(PERSONAL_DATA[0][0])
    assert email.findall("write to ann.b+c@mail.example.org, or x@y") == ["ann.b+c@mail.example.org"]
    texts = ["a" * 1_000_000, "x" * 500_000 + " ann@example.org", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    begun = time.monotonic()
    email.findall(texts[0])
    assert time.monotonic() - begun < 2
    found = {row.doc_id: row.n_edits for row in token_counts_after_redaction(spark, str(tmp_path)).collect()}
    assert found == {0: 0, 1: 1, 2: 0}
