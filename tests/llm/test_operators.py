"""Each operator against a plain reimplementation or an exact round trip, over small rows with odd ones among them.

All texts, vectors and conversations here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leakwatch.llm import linededup, rans
from leakwatch.llm.ann import _projected, nearest_neighbours
from leakwatch.llm.chat import format_preferences
from leakwatch.llm.components import connected_components
from leakwatch.llm.linededup import drop_repeated_lines, word_hashes
from leakwatch.llm.mixing import mix_sources, schedule
from leakwatch.llm.packing import near_equal_windows, pack_documents
from leakwatch.llm.quality import fit_positive_unlabelled, held_out, score_quality, text_features, train_quality_model
from leakwatch.llm.sharding import SlotMap, rebalance, shard_documents
from leakwatch.llm.simhash import fingerprint, near_duplicates
from leakwatch.llm.token_store import read_token_ids, write_token_ids
from leakwatch.llm.tokens import tokenizer_path
from leakwatch.llm.topk import top_k_inner_product

WORDS = [f"w{i}" for i in range(60)]


def texts() -> list[str | None]:
    """Random lines, repeats and small edits of them, and texts without words."""
    rng = random.Random(3)
    lines = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 6, 12, 40]))) for _ in range(25)]
    for line in list(lines):
        words = line.split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        lines.append(" ".join(words))
    out = ["\n".join(rng.choices(lines, k=rng.randrange(1, 7))) for _ in range(40)]
    return out + [out[0], out[1], None, "", " \n\t", "two  spaces and  more ", "é <|endoftext|> ü", "a<|endoftext|>b",
                  "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose other columns carry names that operators use themselves."""
    rows = [(i, text, f"s{i % 4}" if i % 7 else None, i, "x") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, row string").repartition(3)


@lru_cache
def plain_tokenizer() -> Tokenizer:
    """The vocabulary as the tokenizers library loads it, with no setting changed."""
    return Tokenizer.from_file(tokenizer_path())


def ids_of(text: str | None, end: int) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids + [end]


def test_line_dedup_equals_brute_force(docs):
    seen, expected = [], {}
    for doc_id, text in enumerate(texts()):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if not words or not any(len(words & other) >= 0.8 * len(words | other) - 1e-9 for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected[doc_id] = None if text is None else "\n".join(kept)
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "removed_lines"]
    assert {row.doc_id: row.text for row in out.collect()} == expected


def test_long_lists_of_near_copies_are_compared_in_parts(spark, monkeypatch):
    """Near copies of one template, and lines that share some of its words only."""
    rng, lists = random.Random(4), []
    lines = [" ".join([*WORDS[:12], f"n{i}"]) if i % 3 else " ".join(rng.sample(WORDS[:24], 9)) for i in range(600)]
    candidates = linededup._candidates

    def watched(postings, *rest):
        lists.append(postings.groupBy("word").count().agg(F.max("count")).first()[0])
        return candidates(postings, *rest)

    monkeypatch.setattr(linededup, "_LIST_ROWS", 40, raising=False)
    monkeypatch.setattr(linededup, "_candidates", watched)
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {row.doc_id for row in drop_repeated_lines(table).where("removed_lines > 0").collect()}
    sets = [set(line.split()) for line in lines]
    assert removed == {i for i, x in enumerate(sets) if any(len(x & y) >= 0.8 * len(x | y) - 1e-9 for y in sets[:i])}
    assert max(lists) <= 3 * 40


def test_a_line_is_not_its_own_repeat(spark):
    """Two words whose hashes agree in the bits that a prefix keeps."""
    words = np.array([f"x{i}" for i in range(300_000)])
    kept = word_hashes(np.frombuffer(" ".join(words).encode(), np.uint8))[0] >> np.uint64(32)
    order = np.argsort(kept, kind="stable")
    at = np.flatnonzero(kept[order][1:] == kept[order][:-1])[0]
    line = " ".join([*words[order[at:at + 2]], *WORDS[:8]])
    table = spark.createDataFrame([(0, line)] + [(i, WORDS[i % 8]) for i in range(1, 40)], "doc_id long, text string")
    assert drop_repeated_lines(table).where("doc_id = 0").first().text == line


def test_lines_without_a_common_word_stay(spark):
    table = spark.createDataFrame([(1, "one two three four five"), (2, "six seven eight nine ten")], "doc_id long, text string")
    assert {row.removed_lines for row in drop_repeated_lines(table).collect()} == {0}


def test_near_duplicates_equal_brute_force(docs):
    prints = [fingerprint(text) for text in texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, other in enumerate(prints) if (mine ^ other).bit_count() <= 2) for mine in prints]
    out = near_duplicates(docs).collect()
    assert {row.doc_id: row.component_id for row in out} == dict(enumerate(group))
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")) \
        .union(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], "a long, b long"))
    roots = {row.node: row.root for row in connected_components(links).collect()}
    assert roots == {**{i: 1 for i in range(1, 201)}, 900: 900, 901: 900}


def test_packing_keeps_every_id_once(docs):
    rows = pack_documents(docs, capacity=256, piece_tokens=64).collect()
    pieces = sorted((row.doc_id, row.start, row.ids) for row in rows)
    found = {doc: b"".join(ids for _, _, ids in parts) for doc, parts in groupby(pieces, lambda piece: piece[0])}
    assert found == {i: np.array(ids_of(text, 1), "<u4").tobytes() for i, text in enumerate(texts())}
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 256 and sum(sequences.values()) > 0.9 * 256 * len(sequences)


def test_window_count_rises_until_all_fit():
    assert near_equal_windows(np.array([6, 6, 6]), 10).max() == 2
    assert sorted(np.bincount(near_equal_windows(np.array([8, 7, 6, 5, 4]), 15), [8, 7, 6, 5, 4])) in ([14, 16], [15, 15], [8, 11, 11])


def test_mix_meets_targets(docs):
    rows = schedule(docs).select("row.source", "row.doc_id", "size", "source_size", "target", "taken").collect()
    total = sum(row["size"] for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [row for row in rows if row.source == source]
        assert target <= 3 * own[0].source_size + 1e-6 and own[0].source_size == sum(row["size"] for row in own)
        assert abs(sum(row.taken for row in own) - target) <= 1
    assert all(0 <= row.taken <= 3 * row["size"] for row in rows)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len(row.text.split()) for row in mixed.collect()) == sum(row.taken for row in rows)


def test_token_files_round_trip(spark, docs, tmp_path):
    write_token_ids(docs, str(tmp_path / "ids"))
    start = 0
    for row, text in zip(sorted(read_token_ids(spark, str(tmp_path / "ids")).collect()), texts(), strict=True):
        expected = ids_of(text, 2)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(expected), np.array(expected, "<u4").tobytes())
        start += len(expected)


@pytest.mark.parametrize("count", [1, 2, 255, 5000, 100_003])
def test_entropy_coder_round_trip(count):
    ids = (np.random.default_rng(count).geometric(0.01, count) - 1).astype(np.uint32)
    table = rans.frequency_table(ids)
    assert table.sum() == 1 << rans.PRECISION
    assert (rans.decode(count, *rans.encode(ids, table), table) == ids).all()


def test_shards_are_even_and_gapless(spark, docs, tmp_path):
    rows = shard_documents(docs, 3, SlotMap(spark, str(tmp_path / "slots"))).collect()
    assert len(rows) == len(texts())
    for shard in range(3):
        assert sorted(row.place for row in rows if row.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_a_stored_map_is_edited(spark, docs, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path / "slots"))
    first = {row.row.doc_id: row.shard for row in shard_documents(docs, 4, slot_map).collect()}
    assert {row.row.doc_id: row.shard for row in shard_documents(docs, 4, slot_map).collect()} == first
    grown = {row.row.doc_id: row.shard for row in shard_documents(docs, 5, slot_map).collect()}
    assert slot_map.latest()[0] == 4 and 4 in grown.values()
    moved = [shard for doc_id, shard in grown.items() if shard != first[doc_id]]
    assert len(moved) < len(first) / 2


def test_growing_moves_slots_into_the_new_shard_only():
    loads = np.random.default_rng(1).integers(50, 60, 4096).astype(float)
    before = rebalance(np.arange(4096) % 8, loads, 8)
    after = rebalance(before, loads, 9)
    totals = np.bincount(after, loads)
    assert totals.max() - totals.min() < 60
    assert (after[after != before] == 8).mean() > 0.95


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, [0.0] * 8), (402, None), (403, [None] * 8), (404, [float("nan")] * 8),
             (405, [float("inf")] * 8), (406, []), (407, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute(vectors, k, quantised):
    rows = {row.vec_id: row.embedding for row in vectors.collect()}
    usable = {i: np.floor(256 * np.array(v)).astype(int) if quantised else np.array(v) for i, v in rows.items()
              if v and len(v) == 8 and None not in v and np.isfinite(v).all() and (quantised or any(v))}
    best = {}
    for query in (i for i in usable if i % 20 == 0):
        scores = sorted((-(usable[query] * v).sum(), i) for i, v in usable.items() if i != query)
        best[query] = [(i, -score) for score, i in scores[:k]]
    return best


def test_top_k_equals_brute_force(vectors):
    found = {}
    for row in top_k_inner_product(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found == brute(vectors, 5, True)


def test_vectors_without_components_are_left_out(spark):
    table = spark.createDataFrame([(0, []), (1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    for search in (top_k_inner_product, nearest_neighbours):
        assert {(row.query_id, row.vec_id) for row in search(table, table).collect()} == {(1, 2), (2, 1)}


def test_neighbours_are_nearly_all_found(vectors):
    found = {}
    for row in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    expected = brute(vectors, 20, False)
    assert found.keys() == expected.keys() and all(len(ids) == 20 for ids in found.values())
    assert sum(len(found[q] & {i for i, _ in near}) for q, near in expected.items()) >= 0.9 * 20 * len(expected)


def test_tied_neighbours_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    same = rng.normal(size=8).tolist()
    rows = [(i, same if i % 2 else (0.1 * rng.normal(size=8)).tolist()) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id in (1, 301)"), 20).orderBy("query_id", "rank").collect()
    assert [row.vec_id for row in found] == [*range(3, 43, 2), *range(1, 41, 2)]


@pytest.mark.parametrize("noise", [0, 0.02])
def test_neighbours_beside_a_large_group_are_found(spark, noise):
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rows, group = unit(rng.normal(size=(4000, 32))), unit(rng.normal(size=32))
    rows[::3] = unit(group + noise * unit(rng.normal(size=rows[::3].shape)))
    asked = rng.normal(size=(40, 32))
    asked = 0.35 * group + np.sqrt(1 - 0.35 ** 2) * unit(asked - np.outer(asked @ group, group))
    table, queries = (spark.createDataFrame([(first + i, row.tolist()) for i, row in enumerate(part)],
                                            "vec_id long, embedding array<double>") for first, part in ((0, rows), (9000, asked)))
    found = {(row.query_id - 9000, row.vec_id) for row in nearest_neighbours(table, queries, 20).collect()}
    near = np.argsort(-(asked @ rows.T), axis=1, kind="stable")[:, :20]
    assert sum((i, j) in found for i, ids in enumerate(near.tolist()) for j in ids) >= 0.97 * 20 * len(asked)


def test_quality_on_held_out_labels(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS, k=80)) if i % 4 else "BUY!! NOW!! " * 30, int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows + [(900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    model = train_quality_model(table, table.select("doc_id", "quality"))
    scored = score_quality(table, model).where(held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()
    assert scored and all((row.score >= 0.7) == bool(row.quality) for row in scored)
    assert held_out(F.col("doc_id")) is not None and zlib.crc32(b"1") % 4 != 2


def test_risk_stays_bounded_when_all_texts_are_good():
    rows = np.array([text_features("some plain words here " + word) for word in WORDS])
    assert fit_positive_unlabelled(rows, rows, 0.9).score(rows).min() > 0.7


def test_preferences_share_one_prompt(spark):
    ask, good, bad = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "No")
    pairs = spark.createDataFrame(
        [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [ask], [ask, bad]),
         (5, [(None, None), good], [(None, None), bad])],
        "pair_id int, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>")
    out = {row.pair_id: row for row in format_preferences(pairs).collect()}
    assert [out[i].prompt_turns for i in range(1, 6)] == [1, 2, 0, 1, 1]
    assert [out[i].has_preference for i in range(1, 6)] == [True, False, False, True, True]
    assert out[1].prompt == "<|start|>user\nHi<|end|>\n"
    assert [(part.text, part.trained) for part in out[1].chosen] == [("<|start|>assistant\nHello<|end|>\n", True)]


def test_empty_tables(spark, docs, vectors, tmp_path):
    none, no_vectors = docs.where("false"), vectors.where("false")
    assert not drop_repeated_lines(none).count() and not near_duplicates(none).count()
    assert not pack_documents(none).count() and not mix_sources(none).count()
    assert not shard_documents(none, 3, SlotMap(spark, str(tmp_path / "slots"))).count()
    assert not top_k_inner_product(no_vectors, no_vectors).count() and not nearest_neighbours(vectors, no_vectors).count()
    write_token_ids(none, str(tmp_path / "ids"))
    assert not read_token_ids(spark, str(tmp_path / "ids")).count()
    assert not score_quality(none, train_quality_model(none, none.selectExpr("doc_id", "1 as quality"))).count()


def test_a_search_does_not_depend_on_earlier_ones():
    rows = np.random.default_rng(12).normal(size=(3000, 16))
    once, often = _projected(rows), _projected(rows)
    for other in range(50, 90):
        often(100 * rows[other], other, 20)
    assert all((once(rows[i], i, 20)[0] == often(rows[i], i, 20)[0]).all() for i in (3, 1, 2))
