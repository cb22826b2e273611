"""Test that fill-in-the-middle (FIM) output matches a string-slicing reference and round-trips exactly."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberfit.llm import fill_in_middle, jobs, jobs_sql
from emberfit.llm.fill_in_middle import (
    FORMS,
    UNITS,
    InfillingConfig,
    Sentinels,
    apply_fim,
    invert_fim,
)
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import made_up

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}
LONG_SENTINELS = Sentinels("<|pré|>", "<|middle|>", "🙃")


def reference_split_text(
    text: str, draws: list[int], form: str, infilling: InfillingConfig
) -> tuple:
    units = re.findall(UNIT_PATTERNS[infilling.unit], text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if form == "plain":
        return len(units), form, None, None, text
    sentinels = infilling.sentinels
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix][
        :: 1 if form == "psm" else -1
    ]
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, sentinels.middle, middle]),
    )


def reference_fim_transform(
    doc_id: int | None, text: str | None, infilling: InfillingConfig
) -> tuple:
    digest = hashlib.sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_draws, fim_draw, spm_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in infilling.sentinels.by_part)
        or fim_draw % 100 >= infilling.percent
    ):
        form = "plain"
    else:
        form = "spm" if spm_draw % 100 < infilling.spm_percent else "psm"
    return doc_id, *reference_split_text(text or "", split_draws, form, infilling)


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("character", 100, 50, 7, LONG_SENTINELS),
        InfillingConfig("line", 100, 100, -3),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, rows, infilling):
    rows += [
        (200 + n, text)
        for n, text in enumerate(["a<P>b", "<S>", "x <M", "<<>>P> S>", "<P<S<M"] * 4)
        if rows
    ]
    restored = invert_fim(
        apply_fim(made_up.make_documents_df(spark, rows), infilling),
        infilling.sentinels,
    )
    assert_same_rows(
        restored,
        [(*reference_fim_transform(*row, infilling), row[1] or "") for row in rows],
    )


@given(
    st.lists(
        st.tuples(
            st.text("aZ[@{`é\n <>🙂", max_size=9),
            *[st.integers(0, 99)] * 2,
            st.integers(0, 2),
        ),
        min_size=1,
    ),
    st.sampled_from(UNITS),
)
def test_arbitrary_batches_match_reference_and_round_trip(cases, unit):
    infilling = InfillingConfig(unit, sentinels=LONG_SENTINELS)
    rows = [
        {"doc_id": 0, "text": text, "draws": draws, "form": form}
        for text, *draws, form in cases
    ]
    result = fill_in_middle._rearrange_batch(
        pa.RecordBatch.from_pylist(rows), infilling
    )
    outputs = result["output"].cast(pa.string())
    actual = collect_rows(
        pa.table(result)
        .drop_columns(["doc_id", "output"])
        .append_column("output", outputs)
    )
    assert actual == [
        reference_split_text(text, draws, FORMS[form], infilling)
        for text, *draws, form in cases
    ]
    restored = fill_in_middle._restore_texts(outputs, result["form"], LONG_SENTINELS)
    assert restored.cast(pa.string()).to_pylist() == [text for text, *_ in cases]


def test_invert_fim_returns_null_for_malformed_outputs_and_preserves_other_columns(
    spark,
):
    cases = [
        ("psm", "<P>a<S>c<M>b", "abc"),
        ("spm", "<S>c<P>a<M>b<M>", "ab<M>c"),
        ("plain", "<M>", "<M>"),
        ("spm", "<P>a<S>c<M>b", None),
        ("psm", "<P>a<S>c", None),
        ("psm", "x<P>a<S>c<M>b", None),
        ("psm", "", None),
        ("psm", None, None),
        ("plain", None, None),
        ("other", "a", None),
        (None, "a", None),
    ]
    examples = literal_table(spark, cases, "form string, output string, wanted string")
    restored = invert_fim(
        examples.selectExpr(
            "'stale' AS TEXT", "form", "output", "wanted AS `a.b`", "1 AS _1"
        )
    )
    assert restored.columns == ["form", "output", "a.b", "_1", "text"]
    assert_same_rows(restored, [(*case, 1, case[2]) for case in cases])


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<S>"),
        ("<P>", "P", "<S>"),
        ("ab", "bc", "d"),
        ("##", "<M>", "<S>"),
    ],
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_job_matches_reference_sql_on_sample(spark, sample_dir):
    expected = made_up.query_rows(sample_dir, jobs_sql.INFILLING_CHECKSUMS)
    assert_same_rows(jobs.audit_infilling(spark, sample_dir), expected)


def test_round_trip_requires_no_shuffle(docs):
    assert "Exchange" not in get_physical_plan(invert_fim(apply_fim(docs)))
