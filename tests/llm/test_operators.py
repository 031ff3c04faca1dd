import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import (
    co_training,
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    token_counts,
    training_order,
    url_filter,
)
from larder.llm.components import connected_components
from larder.llm.token_ids import Encoder
from larder.session import shared_dir
from tests.llm.conftest import words

ENCODER = Encoder()
LABELS = "doc_id long, good int"


def rows_of(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def operators(spark, docs):
    benchmark = spark.createDataFrame([("b", words(5, 12)), (None, "a"), ("c", None)], "item_id string, text string")
    model = language_model.train(docs)
    edits = docs.withColumn("edits", F.expr("array(struct(1 as start, 2 as length, 'é x' as replacement), null)"))
    return {
        "line_dedup": line_dedup.drop_frequent_lines(docs, min_documents=2),
        "quality_rules": quality_rules.judge_quality(docs),
        "decontamination": decontamination.benchmark_matches(docs, benchmark),
        "near_duplicates": near_duplicates.near_duplicate_groups(docs),
        "packing": packing.with_offsets(packing.pack_documents(docs, ENCODER)),
        "training_order": training_order.training_shards(docs, ENCODER),
        "language_model": language_model.pseudo_likelihood(docs, model),
        "co_training": co_training.score_quality(docs, spark.createDataFrame([(1, 1), (2, None)], LABELS)),
        "token_counts": token_counts.count_tokens_after_edits(edits, ENCODER),
        "url_filter": url_filter.filter_urls(docs, (), id_column="doc_id", url_column="text"),
    }


def test_odd_rows_give_one_result_each(spark, odd_docs):
    found = {name: df.collect() for name, df in operators(spark, odd_docs).items()}
    per_row = set(found) - {"near_duplicates", "packing", "training_order"}
    assert {name: len(found[name]) for name in per_row} == dict.fromkeys(per_row, 8)
    assert len(found["near_duplicates"]) == 7  # the row without an id is left out
    whole = sum(len(ENCODER.ids(row.text)) + 1 for row in odd_docs.collect())
    assert sum(row.length for row in found["packing"]) == whole
    assert sum(part.length for shard in found["training_order"] for parts in shard.parts for part in parts) == whole


def test_empty_tables_give_empty_results(spark, odd_docs):
    for name, df in operators(spark, odd_docs.limit(0)).items():
        assert df.count() == 0, name


def test_frequent_lines_go_everywhere_and_others_keep_their_order(make_docs):
    docs = make_docs(["a\n Shared \nb", "shared", "c\n\nSHARED\t", "d\nÉ", "é"])
    found = rows_of(line_dedup.drop_frequent_lines(docs, min_documents=3))
    assert [found[n].text for n in range(5)] == ["a\nb", "", "c\n", "d\nÉ", "é"]
    assert [found[n].n_dropped for n in range(5)] == [1, 1, 1, 0, 0]


def test_repeated_windows_against_plain_count(make_docs):
    random.seed(4)
    texts = [" ".join(random.choice("abc") for _ in range(random.randrange(40))) for _ in range(200)]
    found = rows_of(quality_rules.judge_quality(make_docs(texts)))
    for number, text in enumerate(texts):
        parts = text.split()
        windows = [tuple(parts[i : i + 8]) for i in range(len(parts) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        assert found[number].n_repeat_words == len(covered), text


def test_documents_of_shared_lines_are_depleted_but_copies_are_not(make_docs):
    banner = words(0, 25)
    shared = [f"{banner}\n{n}" for n in range(0, 40)]
    copies = [words(1000, 60)] * 40
    clean = [words(2000 + 100 * n, 60) for n in range(100)]
    found = rows_of(quality_rules.judge_quality(make_docs(shared + copies + clean)))
    assert not any(found[n].kept for n in range(40))
    assert all(found[n].kept for n in range(40, 180))


def test_shared_lines_count_on_large_hosts_too(make_docs):
    shared = [f"{words(0, 25)}\n{n}" for n in range(40)]
    clean = [words(2000 + 100 * n, 60) for n in range(800)]
    found = rows_of(quality_rules.judge_quality(make_docs(shared + clean)))
    assert [n for n in range(840) if not found[n].kept] == list(range(40))


def test_near_duplicates_against_all_pairs(make_docs):
    random.seed(2)
    texts = []
    for group in range(30):
        base = [f"g{group}w{random.randrange(500)}" for _ in range(random.choice((3, 8, 60, 300)))]
        for _ in range(random.randrange(1, 7)):
            base = [word if random.random() > 0.02 else "new" + str(random.random()) for word in base]
            texts.append(" ".join(base))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, 1))} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[n]] == root[n] for n in root):
            break
    found = rows_of(near_duplicates.near_duplicate_groups(make_docs(texts)))
    assert [found[n].component_id for n in range(len(texts))] == root


def test_components_of_long_chains(spark):
    chain = [(n, n + 1) for n in range(50)] + [(100, 101), (103, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(n, 0) for n in range(51)] + [(100, 100), (101, 100), (103, 100)]


@pytest.mark.parametrize("block_chars", [8_000_000, 10])
def test_benchmark_passages_against_plain_search(spark, make_docs, block_chars):
    random.seed(3)
    texts = [" ".join(random.choice("abcdex") for _ in range(60)) for _ in range(60)] + ["zz yy", None]
    items = {"1": "A, b. c", "2": " ".join(random.choice("abcde") for _ in range(9)), "3": "q", "4": texts[5][20:60]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    matches = decontamination.benchmark_matches(make_docs(texts), benchmark, 4, block_chars=block_chars)
    # However many blocks there are, a job holds the items of one.
    assert matches._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    found = rows_of(matches)
    for number, text in enumerate(texts):
        parts, hit, names = (text or "").split(), set(), set()
        for name, item in items.items():
            item = re.findall("[a-z]+", item.lower())
            size = min(4, len(item))
            for i in range(len(item) - size + 1):
                for k in range(len(parts) - size + 1):
                    if parts[k : k + size] == item[i : i + size]:
                        hit.update(range(k, k + size))
                        names.add(name)
        assert (found[number].n_hit, {s.item_id for s in found[number].spans}) == (len(hit), names)
    longest = max(found[5].spans, key=lambda span: span.length)
    assert (longest.item_id, longest.start, longest.length) == ("4", 10, 20)


def test_packing_keeps_every_token_once_with_little_padding(make_docs):
    random.seed(1)
    texts = [words(random.randrange(10**6), random.randrange(900)) for _ in range(300)]
    pieces = packing.with_offsets(packing.pack_documents(make_docs(texts), ENCODER)).toPandas()
    for number, rows in pieces.sort_values("start").groupby("doc_id"):
        whole = np.append(ENCODER.ids(texts[number]), 0)
        assert np.array_equal(np.concatenate(list(rows["ids"])), whole)
        assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in rows.itertuples())
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 1024 and filled.sum() > 0.99 * 1024 * len(filled)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]]


def test_token_ids_equal_the_tokenizer_they_come_from():
    import os

    from tokenizers import Tokenizer

    original = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("It's 1 née\n\n  x", "<|endoftext|>a", "a" + " " * 60000 + "b", "\n" * 60000, "日本 \x00"):
        assert list(ENCODER.ids(text)) == original.encode(text, add_special_tokens=False).ids


def test_training_order_round_trip_and_resumed_read(make_docs):
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 9)) == list(range(size))
    texts = [words(n, 50 * n) for n in range(30)]
    shards = training_order.training_shards(make_docs(texts), ENCODER, 7, 64, 16)
    sequences = list(training_order.read_sequences(shards, sequence_length=64))
    index = shards.orderBy("shard_id").collect()
    found = {}
    for ids, parts in zip(sequences, (parts for shard in index for parts in shard.parts), strict=True):
        for part in parts:
            found[part.doc_id, part.start], ids = ids[: part.length], ids[part.length :]
    for number, text in enumerate(texts):
        pieces = [ids for (doc, _), ids in sorted(found.items(), key=lambda entry: entry[0]) if doc == number]
        assert np.array_equal(np.concatenate(pieces), np.append(ENCODER.ids(text), 0))
    # Slot 37 is the sixth of the third file.
    with open(index[2].path.removeprefix("file:"), "rb") as data:
        data.seek(5 * index[2].stride)
        assert np.array_equal(np.frombuffer(data.read(128), "<u2"), sequences[37])
    assert np.array_equal(list(training_order.read_sequences(shards, 37, 64)), sequences[37:])


def test_training_order_does_not_depend_on_how_slots_are_grouped(spark, make_docs, monkeypatch):
    def order():
        shards = training_order.training_shards(make_docs(texts), ENCODER, 7, 64, 16)
        index = [tuple(row) for row in shards.drop("path").orderBy("shard_id").collect()]
        return index, [ids.tobytes() for ids in training_order.read_sequences(shards, sequence_length=64)]

    def stored_bytes():
        files = Path(shared_dir(spark).removeprefix("file:"), "larder", "token_sequences").rglob("*.parquet")
        return sum(file.stat().st_size for file in files)

    texts, before = [words(n, 900) for n in range(60)], stored_bytes()
    index, sequences = order()
    # Stored on the way, the sequences take far less room than in the shards.
    assert 2 * (stored_bytes() - before) < sum(map(len, sequences))
    monkeypatch.setattr(training_order, "WRITTEN_TOGETHER", 1)
    monkeypatch.setattr(training_order, "MOST_TASKS", 3)
    assert len(index) > 6 and order() == (index, sequences)


def test_token_counts_after_random_edits():
    random.seed(1)
    parts = ["a", " ", "  ", "\n", "word ", "x\n\n y", "don't ", "é", "1234", " !? ", "<|endoftext|>", "\x1c ", "\t"]
    for _ in range(500):
        text = "".join(random.choice(parts) for _ in range(random.randrange(60)))
        tree = token_counts.TokenTree(text, ENCODER, random.choice((1, 4, 20)))
        for _ in range(4):
            start, length, new = random.randrange(len(text) + 1), random.randrange(8), random.choice(["", *parts])
            tree.edit(start, length, new)
            text = text[:start] + new + text[start + length :]
            assert ("".join(tree.leaves), tree.tokens) == (text, ENCODER.count(text))


def test_kept_trees_take_further_edits(make_docs):
    texts = [words(0, 3000), None, "", "a b"]
    edit = F.expr("array(struct(7 as start, 2 as length, 'new words' as replacement))")
    once = token_counts.count_tokens_after_edits(make_docs(texts).withColumn("edits", edit), ENCODER, keep_trees=True)
    again = once.select("doc_id", "text", "tree").withColumn("edits", edit)
    twice = rows_of(token_counts.count_tokens_after_edits(again, ENCODER, tree_column="tree", keep_trees=True))
    for number, text in enumerate(texts):
        text = text or ""
        for _ in range(2):
            text = text[:7] + "new words" + text[9:]
        row = twice[number]
        assert (row.text, row.tokens_after) == (text, ENCODER.count(text))
        assert sum(leaf.tokens for leaf in row.tree) == row.tokens_after
    assert twice[0].chars_encoded < 2000 < twice[0].chars


def test_an_edit_encodes_only_its_surroundings():
    tree = token_counts.TokenTree(words(0, 20000), ENCODER)
    tree.edit(50000, 5, "changed")
    assert tree.encoded < 1500


def test_url_rules_and_ratio(spark):
    rules = (url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"))
    urls = ["http://a.EXAMPLE.net/en/1?q", "http://net/", "http://xnet/", "http://b.net", "no scheme", None]
    urls += [f"http://good{n}.example.net/en/{n}" for n in range(50)] + [f"http://casino{n}.net/win" for n in range(50)]
    urls += ["http://casino7.com/win", "http://good7.example.com/en/3"]
    found = rows_of(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules), "page_id")
    assert [found[n].rule for n in range(6)] == ["example.net/en/", "net/", None, None, None, None]
    assert (found[0].host, found[0].path, found[5].host) == ("a.example.net", "/en/1", "")
    assert [found[n].verdict for n in (0, 1, 106, 107)] == ["allow", "block", "block", "allow"]


def test_predictable_text_scores_higher(make_docs):
    random.seed(5)
    regular = ["the cat sat on the mat and the dog sat on the rug " * 20] * 40
    shuffled = [" ".join(random.sample(text.split(), len(text.split()))) for text in regular]
    docs = make_docs(regular + shuffled)
    found = rows_of(language_model.pseudo_likelihood(docs, language_model.train(docs)))
    assert min(found[n].mean_log_likelihood for n in range(40)) > max(found[n].mean_log_likelihood for n in range(40, 80))


def test_training_learns_from_every_word(make_docs):
    shape = language_model.Shape()
    texts = [words(0, 3000), None, "a b c"]
    _, vocabulary = language_model.count_words(make_docs(texts).select("text"), shape)
    batch = pa.RecordBatch.from_pydict({"text": texts})
    passes = [language_model._learn(iter([batch]), shape, vocabulary, shape.start(), n) for n in range(shape.rounds)]
    assert sum(part.column("words")[0].as_py() for learnt in passes for part in learnt) == 3003


@pytest.mark.parametrize("listed", [1_000_000, 2200])
def test_every_distinct_word_has_a_chance_of_its_own(make_docs, listed):
    frequent = [f"w{n}" for n in range(3000) for _ in range(1 + n % 4)]
    model = language_model.train(make_docs(frequent), language_model.Shape(listed=listed))
    found = rows_of(language_model.pseudo_likelihood(make_docs([f"w{n}" for n in range(3000)] + ["unseen"]), model))
    chances = np.exp([found[n].log_likelihood for n in range(3001)])
    assert 0.9 < chances[:3000].sum() < 1
    # Words that share an id: four times as likely when they occur four times.
    hashes = language_model._hashes(pa.array([f"w{n}" for n in range(3000)]))[0]
    ids = model.vocabulary.ids(hashes)
    once, often = next((a, b) for a in range(0, 3000, 4) for b in range(3, 3000, 4) if ids[a] == ids[b])
    assert chances[often] == pytest.approx(4 * chances[once], rel=1e-4)


def test_co_training_finds_held_out_bad_documents(spark, make_docs):
    random.seed(6)
    texts = [words(random.randrange(300), 40) + (" rubbish" if n % 3 == 0 else "") for n in range(600)]
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(300)], LABELS)
    found = rows_of(co_training.score_quality(make_docs(texts), labels))
    right = sum(found[n].kept == (n % 3 > 0) for n in range(300, 600))
    assert right >= 0.95 * 300
