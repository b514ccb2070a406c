"""Scan documents for licence texts and notices."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seamwise.llm.arrays import offsets_to_row_indices, pack_lists, make_struct_array
from seamwise.llm.license_markup import TokenAutomaton
from seamwise.llm.license_templates import CONFIDENCE, TEMPLATES, LicenseTemplate
from seamwise.llm.words import ALPHANUMERIC, hash_words
from seamwise.llm.workers import apply_in_slices, sanitize_text

SCAN_TYPE = (
    "STRUCT<n_words: BIGINT, matches: "
    "ARRAY<STRUCT<label: STRING, form: STRING, start_word: BIGINT, end_word: BIGINT, confidence: DOUBLE>>>"
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add a `license_scan` column with the word count of `text` and all template matches, ordered by position.

    Words are runs of letters and digits. Positions are zero-based and end-exclusive. Matches may overlap, and each
    template reports its longest match at each start position. No shuffle is required.

    Every row is scanned independently and in full, including duplicates. Null and empty texts have no words or
    matches, and empty input produces empty output. Other columns are preserved, but an existing `license_scan`
    column is overwritten.
    """
    scan = apply_in_slices(
        documents.sparkSession,
        LicenseScanner(templates),
        sanitize_text("text"),
        SCAN_TYPE,
    )
    return documents.withColumn("license_scan", scan)


class LicenseScanner:
    """Matches compiled licence templates against a batch of texts."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._automaton = TokenAutomaton([template.markup for template in templates])
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._forms = pa.array([template.form for template in templates], pa.string())
        self._confidences = np.array(
            [CONFIDENCE[template.form] for template in templates]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = hash_words(texts, ALPHANUMERIC)
        start, end, template_ids = self._automaton.find(words)
        offsets = np.searchsorted(start, words.offsets)
        text_starts = words.offsets[offsets_to_row_indices(offsets)]
        matches = make_struct_array(
            label=self._labels.take(template_ids),
            form=self._forms.take(template_ids),
            start_word=start - text_starts,
            end_word=end - text_starts,
            confidence=self._confidences[template_ids],
        )
        return make_struct_array(
            n_words=words.sizes, matches=pack_lists(matches, offsets)
        )
