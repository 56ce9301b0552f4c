"""Test line deduplication against a sequential scan of the corpus."""

import random

from foliolake.llm.lines import delete_repeated_runs, winnow_fingerprints
from tests.builders import collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text


def reference_line_dedup(rows, min_lines=3, min_chars=100):
    first_occurrences, results = {}, []
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_lines, len(non_blank)) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    occurrence = {
                        (doc_id, line_no)
                        for line_no in range(
                            non_blank[start][0], non_blank[end - 1][0] + 1
                        )
                    }
                    deleted.update(
                        line_no
                        for _, line_no in occurrence
                        - first_occurrences.setdefault(run, occurrence)
                    )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        results.append((doc_id, deduped_text, sorted(deleted)))
    return sort_rows(results)


def test_removes_only_later_occurrences_of_repeated_runs(spark):
    rng = random.Random(2)
    line_pool = [
        "menu",
        "home ",
        " home",
        "",
        "  ",
        "login",
        "x" * 60,
        "y" * 45,
        "z" * 120,
    ]
    line_pool += [f"line {n}" for n in range(8)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))))
        for doc_id in range(150)
    ]
    expected = reference_line_dedup(rows)
    assert (
        collect_sorted(
            delete_repeated_runs(documents(spark, rows)),
            "doc_id",
            "text",
            "deleted_lines",
        )
        == expected
    )
    assert 200 < sum(len(deleted) for *_, deleted in expected) < 1500


def test_removes_entire_long_run_and_keeps_short_common_line(spark):
    run = "\n".join(f"clause {n}" for n in range(200))
    rows = [
        (1, f"menu\nfirst\n{run}\nend"),
        (2, f"menu\nsecond\n{run}\nother"),
        (3, random_text(1, 51)),
        (4, random_text(1, 51)),
    ]
    deduped_rows = collect_sorted(
        delete_repeated_runs(documents(spark, rows)), "doc_id", "text"
    )
    assert deduped_rows == [rows[0], (2, "menu\nsecond\nother"), rows[2], (4, "")]
    # With a window size of three, winnowing selects about half of the lines.
    assert 70 < winnow_fingerprints(documents(spark, rows[:1])).count() < 130


def test_overlapping_duplicate_preserves_first_occurrence(spark):
    rows = [(1, "\n".join("ababa")), (2, "\n".join("cccccc"))]
    assert collect_sorted(delete_repeated_runs(documents(spark, rows)), "text") == [
        ("a\nb\na",),
        ("c\nc\nc",),
    ]


def test_edge_case_rows_are_unchanged_and_null_ids_sort_last(spark):
    passage = random_text(3, 60)
    rows = [*edge_case_rows(), (None, passage), (999, passage), (999, passage)]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, passage) else text, "extra")
        for doc_id, text in rows
    ]
    assert collect_sorted(
        delete_repeated_runs(documents(spark, rows)), "doc_id", "text", "key"
    ) == sort_rows(expected)
    assert delete_repeated_runs(documents(spark, [])).isEmpty()
