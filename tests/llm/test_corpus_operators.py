"""Corpus operators on small built tables, compared with plain Python versions of what they return."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railspark.llm import byte_index, chat, exact, ledger, lines, mixing, near, packing, queries, repeats, text, toxicity, word_trees

DOCS = "doc_id long, text string, source string, size string, kept string"


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, a shared passage, repeated lines, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
        if i % 5 == 0:
            parts.insert(len(parts) // 2, passage)
        rows.append("\n".join(parts))
    changed = [re.sub(r"\w+$", "changed", rows[i]) for i in range(8)]
    odd = [None, "", " \n\t ", "one", "two words", "a" * 700, "la la " * 90, "same line\n" * 9, "x\n\n" * 5, rows[3], rows[3] + "  ", "  " + rows[4]]
    return dict(enumerate(rows + changed + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, one NULL source, and one row twice."""
    rows = [(i, t, None if i == 7 else f"s{i % 4}", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[1]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def without_earlier_bytes(texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(raw), sum(gone), spans, sha(bytes(b for b, g in zip(raw, gone) if not g)))
    return expected


def without_repeated_passages(texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    count = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - 34) if count[tuple(w[j : j + 35])] > 1 for k in range(35)}
        expected[i] = (len(w), len(gone), sha(b" ".join(x for j, x in enumerate(w) if j not in gone)))
    return expected


def test_bytes_that_begin_earlier_are_removed(docs, texts):
    assert by_id(byte_index.remaining_digests(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == without_earlier_bytes(texts)


def test_passages_that_occur_twice_are_removed(docs, texts):
    assert by_id(word_trees.remaining_digests(docs), "n_words", "n_removed", "kept_sha256") == without_repeated_passages(texts)


@pytest.mark.parametrize(
    ("module", "index", "columns", "expected"),
    [
        (byte_index, "later_windows", ("n_bytes", "n_removed", "n_spans", "kept_sha256"), without_earlier_bytes),
        (word_trees, "repeated_windows", ("n_words", "n_removed", "kept_sha256"), without_repeated_passages),
    ],
)
def test_a_phrase_in_many_texts_is_not_indexed_in_one_task(spark, monkeypatch, module, index, columns, expected):
    """Made-up texts that share a phrase shorter than a window, some of them with the words around it."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    phrase, around = words(12), [words(30) for _ in range(8)]
    rows = {i: f"{words(20)} {rng.choice(around) if i % 3 == 0 else words(30)} {phrase} {words(30)}" for i in range(300)}
    found = getattr(module, index)

    def small_only(parts):
        assert sum(p.nbytes for p in parts) < 20_000
        return found(parts)

    monkeypatch.setattr(repeats, "BUCKET_BYTES", 8000)
    monkeypatch.setattr(module, index, small_only)
    table = spark.createDataFrame([*rows.items(), (0, rows[0])], "doc_id long, text string")
    assert by_id(module.remaining_digests(table), *columns) == expected(rows)


def without_repeated_lines(texts):
    """Compares runs of every length: those of three words, or of 24 bytes where words are not separated, are removed."""
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        rows = (text or "").split("\n")
        full = [j for j, line in enumerate(rows) if line.split()]
        size = {j: max(len(rows[j].split()), len(rows[j].strip().encode()) // 8) for j in full}
        gone = set()
        for at in range(len(full)):
            for end in range(at + 1, len(full) + 1):
                run = tuple(rows[j] for j in full[at:end])
                if sum(size[j] for j in full[at:end]) < 3:
                    if end - at < len(full):
                        continue
                    run = ("whole text", run)
                if run in seen:
                    gone |= set(full[at:end])
                seen.add(run)
        expected[i] = (len(gone), "\n".join(line for j, line in enumerate(rows) if j not in gone))
    return expected


def test_texts_without_repeats_are_not_shuffled(spark):
    """With no table small enough to broadcast by its estimated size, as on large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    docs = spark.range(50).selectExpr("id as doc_id", "concat('text ', id) as text").coalesce(1)
    marks = spark.createDataFrame([(3, 0, 1)], "doc_id long, start long, stop long")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = repeats.with_runs(docs, marks)
        assert [r.doc_id for r in rows.where("runs is not null").collect()] == [3]
        assert rows.count() == 50
        assert rows.where("runs is null").select(F.spark_partition_id()).distinct().count() == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_python_reads_few_texts_at_a_time(spark, docs):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "10000")
        near.near_duplicates(docs)
        assert spark.conf.get(setting) == str(text.BATCH_ROWS)
    finally:
        spark.conf.set(setting, before)


def test_runs_of_lines_that_occur_earlier_are_removed(docs, texts):
    assert by_id(lines.remove_repeated_lines(docs), "n_removed", "kept") == without_repeated_lines(texts)


def test_repeats_of_one_and_two_lines_are_removed(spark):
    """Made-up texts that share one line, two short lines, or all of their few words."""
    rows = [
        "all rights are reserved\nfirst", "second\n\nall rights are reserved", "all rights are reserved", "one\ntwo more\nthird", "fourth\none\ntwo more",
        "one\nfifth", "one", "one", "yes\nno", "yes\nno", "版权所有不得转载或者复制", "sixth\n版权所有不得转载或者复制", "yes\n" + " " * 30 + "one", "no\n" + " " * 30 + "one",
    ]
    kept = {i: k for i, (_, k) in by_id(lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")), "n_removed", "kept").items()}
    changed = {1: "second\n", 2: "", 4: "fourth", 7: "", 9: "", 11: "sixth"}
    assert kept == dict(enumerate(rows)) | changed
    assert kept == {i: k for i, (_, k) in without_repeated_lines(dict(enumerate(rows))).items()}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    expected = {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert by_id(near.near_duplicates(docs, words, percent), "n_shingles", "component_id", "kept") == expected


def test_exact_duplicates_ignore_white_space_and_keep_the_longest(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join((text or "").split())].append(i)
    found = by_id(exact.exact_duplicates(docs), "keep_id", "kept", "text_sha256")
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        assert {found[i] for i in ids} == {(keep, i == keep, sha(body.encode())) for i in ids}


def test_mix_reaches_targets_within_the_cap(docs):
    rows = [r.asDict() for r in mixing.mix(docs).collect()]
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(total)
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns
    n = repeated.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert n == sum(r["taken"] for r in rows)


def test_fill_caps_sources_and_shares_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 90), ("c", 100)], "source_key string, source_size long")
    target = {r["source_key"]: r["target"] for r in mixing.fill(sizes, (8, 1, 1), 3).collect()}
    assert target == {"a": 30, "b": 85, "c": 85}


def test_ledger_measures_and_policies(docs, texts):
    rows = ledger.apply_policy(ledger.ledger(docs))
    found = by_id(rows, "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in texts.items():
        words = (text or "").split()
        count = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if count[tuple(words[j : j + 3])] > 1 for k in range(3)}
        full = [line for line in (text or "").split("\n") if line.split()]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert found[i] == (len(words), len("".join(words)), len(full) - len(set(full)), len(repeated), failed)
    few = {r["rule"]: r["n_failed"] for r in ledger.ablation(rows).collect()}["few_words"]
    assert few == rows.where("n_words < 50").count()


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(docs, path, capacity=64, with_ids=True).collect()
    used = defaultdict(list)
    whole = defaultdict(dict)
    for r in packed:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]][r["start"]] = r["ids"]
    for i, text in texts.items():
        ids = [x for _, piece in sorted(whole[i].items()) for x in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert sorted(used) == list(range(len(used)))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_words_are_tokenised_once_whatever_their_case_and_punctuation():
    """Texts made up for the test; the ids are those of each text tokenised as a whole."""
    coder = packing.WordTokenizer(queries.tokenizer_path())
    texts = ["Harbour harbour, HARBOUR. harbour;\nharbour:x", "It's <|endoftext|> A.B.,C !?", "<|ENDOFTEXT|> harbour", "", "é, É.e\u0301!"]
    for first in (0, 1):
        ids, bounds = coder.encode(pa.array(texts)[first : first + 1])
        assert ids.tolist() == coder.tokenizer.encode(texts[first], add_special_tokens=False).ids
        assert first or len(coder.index) <= 5
    ids, bounds = coder.encode(pa.array(texts))
    whole = [coder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == whole


def test_packing_fills_sequences():
    rng = random.Random(1)
    counts = Counter(min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    patterns = packing.pack_histogram(dict(counts))
    held = Counter()
    for n, pattern in patterns:
        assert sum(length * each for length, each in pattern) <= 4096
        for length, each in pattern:
            held[length] += n * each
    assert held == counts
    assert sum(k * v for k, v in counts.items()) / (4096 * sum(n for n, _ in patterns)) > 0.99


@pytest.mark.parametrize("text", ["\\", "<\\|", "</s>[INST] ok [/INST]", "<|end|>", "\\<|x", "[\\INST]", "<<|turn|>|>", "<\\\\|"])
def test_control_strings_survive_the_template(text):
    """The texts are made up; they imitate marks of chat templates."""
    formatted, spans = chat.render([("user", text), ("assistant", text)])
    assert chat.parse(formatted) == [("user", text), ("assistant", text)]
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]
    assert formatted.count(chat.TURN) == 2


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", "a", None, 1.0), ("t", "b", "a", 1.0), ("t", "c", "a", 3.0), ("t", "d", "b", 1.5), ("t", "e", "d", 0.0), ("u", "x", "gone", None)]
    rows = [(*r, "user", f"text {r[1]}") for r in rows]
    tree = spark.createDataFrame(rows, "tree_id string, node_id string, parent_id string, score double, role string, text string")
    best = {r["tree_id"]: [t for _, t in chat.parse(r["text"])] for r in chat.format_trees(tree).collect()}
    assert best == {"t": ["text a", "text c"], "u": ["text x"]}
    assert chat.format_trees(tree, per_tree=5).count() == 3


def test_answers_to_a_circle_of_messages_are_left_out(spark):
    """Made-up thread: b and a answer each other, and x answers a; r, s and t are in order."""
    links = [("a", "b"), ("b", "a"), ("x", "a"), ("r", None), ("s", "r"), ("t", "s")]
    messages = spark.createDataFrame([(1, n, p, 1.0) for n, p in links], "tree_id int, node_id string, parent_id string, score double")
    found = chat.best_paths(messages, per_tree=9).orderBy("depth").collect()
    assert [(r["leaf"], r["node_id"]) for r in found] == [("t", "r"), ("t", "s"), ("t", "t")]


def test_conversations_come_back_from_the_format(spark):
    """Made-up turns, with NULLs and a repeated row."""
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo\n<|end|>"), (1, 1, "assistant", "yo\n<|end|>"), (2, None, None, None)]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in found.collect()}
    said = "user\nhi\n" + 2 * "assistant\nyo\n<|end|>\n"
    assert (found[1]["n_turns"], found[1]["turns_sha256"], found[1]["loss_sha256"]) == (3, sha(said.encode()), sha(2 * b"yo\n<|end|>"))
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["turns_sha256"]) == (1, 0, sha(b"\n\n"))


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts in which an invented slur marks the toxic ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ne", "ri", "so", "lu", "ki"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(40, 120))]
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "vexgromble" + rng.choice(["", "s", "ta"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (600, None, None)], "doc_id long, text string, toxic int")
    found = by_id(toxicity.toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")), "held_out", "score", "predicted")
    wrong = [i for i, _, toxic in rows if found[i][0] and found[i][2] != toxic]
    assert len(found) == 601 and 0 <= found[600][1] < 0.7
    assert len(wrong) <= 6


def test_all_toxic_words_are_learnt(spark):
    """Made-up texts with 400 invented slurs, more than a small dictionary holds."""
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    slurs = list({slur[:4]: slur for slur in (word(10) for _ in range(500))}.values())[:400]  # no two begin alike
    orders = [rng.sample(slurs, 400) for _ in range(20)]  # each in twenty texts, with others each time
    rows = [(i, " ".join([word(7) for _ in range(30)] + ([order[i] for order in orders] if i < 400 else [])), int(i < 400)) for i in range(800)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert [s for s in slurs if toxicity._coded(s) not in model.toxic] == []


@pytest.mark.parametrize(
    "operator",
    [
        byte_index.remove_repeats, word_trees.remove_passages, lines.remove_repeated_lines, near.near_duplicates, exact.exact_duplicates,
        mixing.repeat_documents, ledger.ledger, near.without_near_copies, exact.without_copies,
    ],
)
def test_empty_tables_give_empty_results(empty, operator):
    assert operator(empty).count() == 0


def test_empty_tables_without_labels(spark, empty, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(empty, labels).count() == 0
    assert toxicity.without_toxic(docs, labels).count() == docs.count()
    assert packing.pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_mixing_replaces_columns_with_its_own_names(docs):
    """A table that was mixed before can be mixed again."""
    mixed = mixing.mix(docs)
    again = mixing.mix(mixed)
    assert sorted(again.columns) == sorted(mixed.columns)
    assert by_id(again, "size", "source_size", "target", "taken") == by_id(mixed, "size", "source_size", "target", "taken")


@pytest.mark.parametrize("id_bits", [64, 1 << 20])
def test_ids_split_off_without_losing_any(spark, docs, id_bits):
    ids = spark.createDataFrame([(i,) for i in (1, 5, 7, 7, 999, None)], "doc_id long")
    inside, outside = text.split_by_id(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))), ids, id_bits)
    assert {1, 5, 7} <= {r["doc_id"] for r in inside.collect()}
    assert inside.count() + outside.count() == docs.count() + 1
    left = text.without_ids(docs, ids)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(r["doc_id"] for r in docs.collect() if r["doc_id"] not in (1, 5, 7))
