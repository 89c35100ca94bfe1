import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.llm.line_dedup import LINES, PARAGRAPHS, remove_duplicate_spans
from tests.llm.support import NO_BROADCAST, collect_by_id, make_documents, random_text
from tests.support import sort_rows, session_settings, collect_sorted

LINE = random_text(0, 8)
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20", **NO_BROADCAST}


def brute_force_dedup(rows):
    seen, results = set(), {}
    line_counts = Counter(
        tuple(line.lower().split()) for _, text in rows for line in text.split("\n")
    )
    for doc_id, text in sorted(rows):
        runs = []
        for line in re.finditer(r"[^\n]+\n?", text):
            normalized = tuple(line[0].lower().split())
            if normalized and normalized in seen:
                extends_run = runs and runs[-1][1] == line.start()
                start, _, n_words, max_count = (
                    runs.pop() if extends_run else (*line.span(), 0, 0)
                )
                runs.append(
                    (
                        start,
                        line.end(),
                        n_words + len(normalized),
                        max(max_count, line_counts[normalized]),
                    )
                )
            seen.add(normalized)
        spans = [
            (a, b)
            for a, b, n_words, max_count in runs
            if n_words >= 5 or b - a >= 20 or max_count > 2
        ]
        results[doc_id] = remove_spans(text, spans), spans
    return results


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def collect_results(df):
    return {
        doc_id: (row.text, [tuple(span) for span in row.removed])
        for doc_id, row in collect_by_id(df).items()
    }


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(4)
    lines = [random_text(seed, rng.randrange(1, 20)) + "é😀" for seed in range(300)] + [
        LINE
    ] * 150
    variants = [
        str,
        str.upper,
        lambda line: " " + line.replace(" ", "\t\xa0"),
        lambda _: " ",
    ]

    def random_line():
        return rng.choice(variants)(rng.choice(lines)) + rng.choice(["\n", "\r\n"])

    rows = [
        (n, "".join(random_line() for _ in range(rng.randrange(8))).rstrip())
        for n in range(200)
    ]
    with session_settings(spark, SMALL_BATCHES):
        assert collect_results(
            remove_duplicate_spans(make_documents(spark, rows[::-1]))
        ) == brute_force_dedup(rows)


def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark):
    texts, passage_spans = [], []
    for n in range(300):
        prefix = f"é {random_text(1000 + n, n % 40)} "
        passage = random_text(n % 50, 30 + 2 * (n % 50))
        passage = passage.upper().replace(" ", "\n", n % 3) if n % 2 else passage
        texts.append(f"{prefix}{passage} {random_text(2000 + n, n % 23)}")
        passage_spans.append((len(prefix), len(prefix) + len(passage)))
    with session_settings(spark, SMALL_BATCHES):
        results = collect_results(
            remove_duplicate_spans(make_documents(spark, enumerate(texts)))
        )
    assert all(results[n] == (texts[n], []) for n in range(50))
    for n in range(50, 300):
        text, (passage_start, passage_end), (cleaned, [(start, end)]) = (
            texts[n],
            passage_spans[n],
            results[n],
        )
        assert cleaned == remove_spans(text, [(start, end)])
        assert (passage_start <= start or n % 40 == 0) and end <= passage_end
        assert (
            len(text[passage_start:start].split())
            <= 14
            >= len(text[end:passage_end].split())
        )


def test_preserves_coincidentally_shared_words_in_adjacent_lines(spark):
    def make_text(n, *middle_lines):
        return "\n".join(
            [
                f"{random_text(n, 9)} the end",
                *middle_lines,
                f"In the {random_text(-n - 500, 9)}",
            ]
        )

    rows = [(n, make_text(n, random_text(9000 + n % 20, 40))) for n in range(100)]
    results = collect_results(remove_duplicate_spans(make_documents(spark, rows)))
    assert all(results[n][0] == make_text(n) for n in range(20, 100))


def test_paragraph_dedup_with_custom_rank(spark):
    rows = [(1, f"{LINE}\nend\n\nown"), (2, f"{LINE}\nother\n\n{LINE} END")]
    result_df = remove_duplicate_spans(
        make_documents(spark, rows), PARAGRAPHS, rank=-F.col("doc_id")
    )
    assert collect_sorted(result_df.select("doc_id", "text")) == [(1, "\nown"), rows[1]]


def test_handles_edge_case_rows(spark):
    rows = [(None, LINE), (1, None), (2, ""), *[(3, f"{LINE}\n{LINE}")] * 2]
    rows += [(4, f"{LINE}\n" * 30_000)]
    result_df = remove_duplicate_spans(make_documents(spark, rows)).select(
        "doc_id", "text", F.size("removed")
    )
    expected = [
        (None, "", 1),
        (1, None, 0),
        (2, "", 0),
        *[(3, f"{LINE}\n", 1)] * 2,
        (4, "", 1),
    ]
    assert collect_sorted(result_df) == sort_rows(expected)
    assert collect_sorted(
        remove_duplicate_spans(make_documents(spark, [(1, " ")]))
    ) == [(1, " ", [])]
    assert remove_duplicate_spans(make_documents(spark, [])).collect() == []


def test_preserves_short_line_regardless_of_duplicate_rows(spark):
    rows = [(1, "Yes, of course."), *[(2, f"{LINE}\nYes, of course.")] * 6]
    for n_partitions in (1, 3):
        result_df = remove_duplicate_spans(
            make_documents(spark, rows).coalesce(n_partitions)
        )
        assert collect_sorted(result_df.select("doc_id", "text")) == rows


def test_removes_short_boilerplate_regardless_of_batch_size(spark):
    footers = {n: "Menu" if n % 30 == 1 else "Read more" for n in range(62)}
    rows = [(n, f"{random_text(n, 6)}\n{footer}") for n, footer in footers.items()]
    expected = rows[:2] + [(n, f"{random_text(n, 6)}\n") for n in range(2, 62)]
    for batch_size in ("1", "3", "100"):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            result_df = remove_duplicate_spans(
                make_documents(spark, rows[::-1]).coalesce(1)
            )
            assert collect_sorted(result_df.select("doc_id", "text")) == sort_rows(
                expected
            )


def test_removes_second_occurrence_of_long_span_without_spaces(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 40)))
    rows = [(1, cjk_text), (2, f"{LINE}\n\n{cjk_text}")]
    for unit in (LINES, PARAGRAPHS):
        result_df = remove_duplicate_spans(make_documents(spark, rows), unit)
        assert collect_sorted(result_df.select("doc_id", "text")) == [
            rows[0],
            (2, f"{LINE}\n\n"),
        ]
