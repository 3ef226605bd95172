"""Test greedy tiling and contamination detection against brute-force implementations."""

import itertools
import random

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SMALL_PARTITION_CONF,
    make_corpus,
    sort_rows,
    random_text,
)
from tests.support import sample_dir, collect_sorted_rows
from tillwatch.llm import decontamination, queries
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.tiling import greedy_tiles
from tillwatch.sources.literals import create_literal_df


def brute_force_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        pairs = zip(item[i:], text[j:])
        return len(
            list(
                itertools.takewhile(lambda pair: pair[0] == pair[1] is not None, pairs)
            )
        )

    while item and text:
        i, j = max(
            itertools.product(range(len(item)), range(len(text))),
            key=lambda pos: match_length(*pos),
        )
        if (length := match_length(i, j)) < min_match:
            break
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))
    return tiles


def brute_force_matches(
    rows: list, items: list, min_coverage: float, min_match: int
) -> list[tuple]:
    matches = []
    for (doc_id, text), (item_id, item) in itertools.product(rows, items):
        covered = sum(
            tile[2] for tile in brute_force_tiles(item.split(), text.split(), min_match)
        )
        if (coverage := covered / len(item.split())) >= min_coverage:
            matches.append((doc_id, item_id, coverage))
    return matches


def benchmark(spark, items: list[tuple]):
    return create_literal_df(spark, items, "item_id bigint, text string")


@hypothesis_settings(max_examples=400, deadline=None, database=None)
@given(
    item=st.lists(st.integers(-1, 1), max_size=25),
    text=st.lists(st.sampled_from([-1, 0, 0, 1, 1, None]), max_size=40),
    min_match=st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == brute_force_tiles(
        item, text, min_match
    )


def test_flags_reordered_and_reformatted_passages_but_not_short_overlaps(spark):
    words = random_text(30, "item").split()
    chunks = [" ".join(words[start : start + 10]) for start in (20, 0, 10)]
    rows = [
        (1, f"{random_text(40, 1)} {' '.join(words)} {random_text(9, 2)}"),
        (2, " and then ".join(chunks)),
        (3, ",\n- ".join(words).upper()),
        (4, " ".join(words[:15])),
        (5, " ".join(words[:14] * 3)),
        (6, " ".join(reversed(words))),
        *EDGE_CASE_DOCUMENTS,
    ]
    item = " ".join(words)
    items_df = benchmark(
        spark, [(8, item), (8, item), (9, item), (1, None), (2, "the greatest id")]
    )
    result = find_contamination(make_corpus(spark, rows), items_df)

    flagged = [
        (1, True, 2, 8, 1),
        (2, True, 2, 8, 1),
        (3, True, 2, 8, 1),
        (4, True, 2, 8, 0.5),
    ]
    clean = [(doc_id, False, 0, None, 0) for doc_id, _ in rows[4:]]
    assert collect_sorted_rows(result.documents.drop("text_hash")) == sort_rows(
        flagged + clean
    )
    tiles_df = result.matches.where("doc_id = 2 AND item_id = 8").selectExpr(
        "inline(tiles)"
    )
    assert collect_sorted_rows(tiles_df) == [(0, 12, 10), (10, 24, 10), (20, 0, 10)]


def test_saturated_filter_does_not_affect_matches(spark, settings, monkeypatch):
    settings(SMALL_PARTITION_CONF)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 128)
    rng = random.Random(3)
    items = [(i, random_text(rng.randrange(3, 16), f"item {i}", 5)) for i in range(12)]
    rows = [(i, random_text(rng.randrange(40), i, 5)) for i in range(40)]

    expected = brute_force_matches(rows, items, 0.6, 3)
    result = find_contamination(
        make_corpus(spark, rows), benchmark(spark, items), 0.6, 3
    )
    assert expected and collect_sorted_rows(result.matches.drop("tiles")) == expected


def test_boilerplate_adds_no_candidate_pairs_but_counts_toward_coverage(
    spark, checkpoints
):
    boilerplate = "which of the following is true of the"
    items = [(i, f"{boilerplate} {random_text(12, f'item {i}')}") for i in range(200)]
    items.append((200, f"{boilerplate} moon"))
    rows = [
        (i, f"{random_text(9, i)} {boilerplate} {random_text(9, -i)}")
        for i in range(200)
    ]
    rows += [
        (200, " ".join(items[7][1].split()[:10])),
        (201, " ".join(items[8][1].split()[:9])),
    ]
    result = find_contamination(make_corpus(spark, rows), benchmark(spark, items))

    boilerplate_matches = [(doc_id, 200, 8 / 9) for doc_id, _ in rows]
    assert collect_sorted_rows(result.matches.drop("tiles")) == sorted(
        [(200, 7, 0.5), *boilerplate_matches]
    )
    (num_candidates,) = (
        step.size for step in checkpoints if step.label == "candidates"
    )
    assert num_candidates == len(rows) + 2


def test_seeds_are_scoped_per_item_when_document_contains_entire_benchmark(
    spark, monkeypatch
):
    captured_pairs = []
    original_tiled = decontamination._tiled
    monkeypatch.setattr(
        decontamination,
        "_tiled",
        lambda pairs, width: captured_pairs.append(pairs)
        or original_tiled(pairs, width),
    )
    items = [(i, random_text(30, i)) for i in range(3000)]
    rows = [(1, "\n".join(text for _, text in items))]
    result = find_contamination(make_corpus(spark, rows), benchmark(spark, items))

    assert collect_sorted_rows(result.documents.drop("text_hash")) == [
        (1, True, 3000, 0, 1)
    ]
    assert collect_sorted_rows(captured_pairs[0].selectExpr("max(size(shared))")) == [
        (26,)
    ]


def test_query_flags_documents_containing_benchmark_items(spark):
    sf_dir = sample_dir("sf0.01")
    items = [
        text.split()
        for _, text in collect_sorted_rows(read_corpus(spark, sf_dir, "benchmark"))
    ]
    expected = [
        (doc_id,)
        for doc_id, text, *_ in collect_sorted_rows(read_corpus(spark, sf_dir))
        if any(" ".join(item) in " ".join(text.split()) for item in items)
    ]
    flagged_df = queries.benchmark_contamination(spark, sf_dir).where("contaminated")
    assert expected and collect_sorted_rows(flagged_df.select("doc_id")) == expected


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, random_text(9, 1))]
    assert find_contamination(
        make_corpus(spark, []), benchmark(spark, rows)
    ).documents.isEmpty()
    result_df = find_contamination(
        make_corpus(spark, rows), benchmark(spark, [])
    ).documents
    assert collect_sorted_rows(result_df.select("doc_id", "contaminated")) == [
        (1, False)
    ]
