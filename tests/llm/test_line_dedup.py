from __future__ import annotations

import pytest

from ebbwatch.llm.line_dedup import BoilerplateSettings, remove_boilerplate
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.support import assert_same_rows


def test_removes_only_lines_meeting_min_sites_threshold(spark):
    cases = [
        ((1, "Home\n\nour own\n Home\r\nrare", "a"), "\nour own\nrare", 2),
        ((2, "our own\n\nHome\n", "a"), "our own\n\n", 1),
        ((2, "our own", "a"), "our own", 0),
        ((3, "rare\n\nHome", "b"), "rare\n", 1),
        ((4, "Home", "c"), "", 1),
        ((4, "Home", "c"), "", 1),
        ((None, "rare\nHome\n\nhome", None), "rare\n\nhome", 1),
        *((row, row[1], 0) for row in make_edge_case_rows()),
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, [row for row, *_ in cases]), BoilerplateSettings(min_sites=3)
    )
    assert_same_rows(
        cleaned_df,
        [
            (n, text, site, *CONFLICTING_COLUMNS, n_removed)
            for (n, _, site), text, n_removed in cases
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_threshold_is_exact_despite_approximate_sketches(spark):
    site_counts = [10, *range(980, 1020), 2000]

    def build_page(site, threshold):
        return "\n".join(
            f"on {n_sites} sites"
            for n_sites in site_counts
            if site < n_sites < threshold
        )

    docs_df = documents(
        spark, [(site, build_page(site, 9999), str(site)) for site in range(2000)]
    )
    cleaned_df = remove_boilerplate(
        docs_df, BoilerplateSettings(min_sites=1000, precision=7)
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(site, build_page(site, 1000)) for site in range(2000)],
    )
