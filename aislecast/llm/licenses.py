"""Detect licence notices using prioritised signature rules.

A keyword prefilter selects the rules to run on each text. Most texts trigger none. Overlapping
detections are resolved by higher priority, then longer match, then earlier rule: a detection fully
contained in one that takes precedence is suppressed. This prevents "CC BY-NC" from also being
reported as the more permissive "CC BY".
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from aislecast.llm.license_signatures import SIGNATURES, Signature
from aislecast.llm.rows import with_struct_fields
from aislecast.llm.tasks import apply_text_udf
from aislecast.llm.words import tokenize_words

_SCAN_RESULT_SCHEMA = """
    n_words long,
    detections array<struct<
        label: string, pattern: string, start: long, end: long, suppressed: boolean>>,
    licenses array<string>,
    score double"""


class LicenseScanner:
    """Reusable scanner that precompiles signatures and indexes them by keyword."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES):
        self._signatures = signatures
        self._regexes = [
            re.compile(f" (?:{s.pattern})(?= )".encode()) for s in signatures
        ]
        self._woken_by = defaultdict(list)
        for index, signature in enumerate(signatures):
            self._woken_by[signature.keyword].append(index)
        self._keywords = frozenset(self._woken_by)

    def scan(self, text: bytes) -> tuple:
        """Return the word count, all detections, unsuppressed labels and a confidence score."""
        words = tokenize_words(text)
        detections = []
        confidence_by_label = {}
        end_by_priority = {}
        for start, end, signature in self._matches(words):
            competing_ends = (
                stop
                for priority, stop in end_by_priority.items()
                if priority >= signature.priority
            )
            suppressed = end <= max(competing_ends, default=0)
            detections.append(
                (signature.label, signature.pattern, start, end, suppressed)
            )
            if not suppressed:
                end_by_priority[signature.priority] = end
                best = confidence_by_label.get(signature.label, 0)
                confidence_by_label[signature.label] = max(best, signature.confidence)
        no_license_prob = math.prod(1 - value for value in confidence_by_label.values())
        return (
            len(words),
            detections,
            sorted(confidence_by_label),
            1.0 - no_license_prob,
        )

    def _matches(self, words: list[bytes]) -> list[tuple[int, int, Signature]]:
        """Return matched word spans, sorted so each follows any match that could suppress it."""
        keywords = self._keywords.intersection(words)
        if not keywords:
            return []
        padded_text = b" ".join([b"", *words, b""])
        matches = sorted(
            (match.start(), -match.end(), -self._signatures[index].priority, index)
            for keyword in keywords
            for index in self._woken_by[keyword]
            for match in self._regexes[index].finditer(padded_text)
        )
        to_word_index = np.flatnonzero(
            np.frombuffer(padded_text, np.uint8) == ord(" ")
        ).searchsorted
        return [
            (
                int(to_word_index(start)),
                int(to_word_index(-neg_end)),
                self._signatures[index],
            )
            for start, neg_end, _, index in matches
        ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan for licence notices and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has a zero-based, end-exclusive span of normalised words and a ``suppressed``
    flag. ``licenses`` holds the sorted labels of unsuppressed detections. ``score`` is the
    confidence, from 0 to 1, that the text contains any notice. Null or empty text has no
    detections and scores 0.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(LicenseScanner(signatures).scan, _SCAN_RESULT_SCHEMA, "text"),
    )
