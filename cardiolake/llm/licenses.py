"""Detect license notices using conditional compression.

Cue words such as "license" mark candidate blocks. Each block is compressed once as a baseline and once with each
template as a raw Zstandard dictionary: the more bytes a template saves, the more it overlaps the block. The top-ranked
templates are then diffed against the block word by word. Compression cannot distinguish version 2 from version 3 or
detect an inserted "not", so only the diff confirms a license. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cache, lru_cache
from heapq import nlargest
from operator import itemgetter
from typing import NamedTuple

import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.documents import readable_text
from cardiolake.llm.license_templates import Template, common_templates
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts

CUE_WORDS = tuple(
    "license licence copyright permission redistribution reserved unencumbered commons cc cc0".split()
)
# License names and negations: a notice that differs from its template in one of these words has a different meaning.
LICENSE_NAME_WORDS = frozenset(
    "mit isc apache mozilla bsd gnu lesser affero nc nd sa noncommercial noderivatives sharealike cc0".split()
)
NEGATIONS = frozenset({"not", "no", "never"})

_FINDINGS_SCHEMA = """array<struct<license: string, verdict: string, start: long, end: long, saved_bytes: int,
    similarity: double, differences: array<struct<expected: string, found: string>>>>"""
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_MAX_CANDIDATES = 6
_PROXIMITY_WORDS = 6
_NEGATION_WINDOW = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = common_templates(),
    cue_words: Sequence[str] = CUE_WORDS,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``licenses``, and all ``findings`` in text order for each row.

    Each finding has its span in code points, the bytes saved by its template, and its similarity to and differences
    from that template. The verdict is ``exact``, ``reworded``, or ``altered`` if a version, name or negation differs.
    Altered notices need manual review and do not confirm a license. Each template must contain one of the
    ``cue_words``, and ties go to the first template.

    Null or empty texts have no findings, and long texts are not truncated. Null and duplicate ids are passed through,
    other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    scanner_args = (
        tuple(templates),
        tuple(word.lower() for word in cue_words),
        min_similarity,
    )
    # Build the scanner on the driver first, so invalid templates fail fast instead of inside a task.
    _get_scanner(*scanner_args)
    findings = map_text_batches(
        lambda texts: _get_scanner(*scanner_args).scan(texts),
        readable_text(),
        _FINDINGS_SCHEMA,
    )
    confirmed = F.filter("findings", lambda finding: finding["verdict"] != "altered")[
        "license"
    ]
    findings_df = docs.select("doc_id", findings.alias("findings"))
    return findings_df.select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed)).alias("licenses"),
        "findings",
    )


class _Finding(NamedTuple):
    license: str
    verdict: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


class _Scanner:
    """Per-worker license scanner holding the templates, their compressors and an LRU cache of findings by block."""

    def __init__(
        self,
        templates: tuple[Template, ...],
        cue_words: tuple[str, ...],
        min_similarity: float,
    ) -> None:
        self.licenses = [template.license for template in templates]
        self.wordings = [
            [_normalize_word(word) for word in _WORD.findall(template.wording)]
            for template in templates
        ]
        self.compressors = [
            _build_compressor(template_words) for template_words in self.wordings
        ]
        self.alone = _build_compressor([])
        self.cues = {_normalize_word(word) for word in cue_words}
        self.cue_pattern = (
            rf"(?i)(^|[^a-z])({'|'.join(map(re.escape, cue_words))})($|[^a-z])"
        )
        self.min_similarity = min_similarity
        self.notices = lru_cache(1024)(self._notices)
        if not templates or any(
            self.cues.isdisjoint(template_words) for template_words in self.wordings
        ):
            raise ValueError("there must be templates, and each must hold a cue word")
        self.reach = 3 * max(map(len, self.wordings)) // 2 + _NEGATION_WINDOW

    def scan(self, texts: Texts) -> list[list[_Finding]]:
        column = texts.column()
        cue_mask = pc.match_substring_regex(column, self.cue_pattern).to_pylist()
        return [
            list(self._findings(text.as_py())) if has_cue else []
            for text, has_cue in zip(column, cue_mask)
        ]

    def _findings(self, text: str) -> Iterator[_Finding]:
        """Yield the findings in a text. Blocks are sized so each notice fits in the block around its first cue word."""
        matches = list(_WORD.finditer(text))
        words = [_normalize_word(match[0]) for match in matches]
        search_end = last_end = 0
        for cue_idx in (i for i, word in enumerate(words) if word in self.cues):
            if cue_idx < search_end:
                continue
            offset = max(cue_idx - self.reach, last_end)
            search_end = cue_idx + self.reach
            for finding in self.notices(tuple(words[offset : search_end + self.reach])):
                if offset + finding.start < search_end:
                    last_end = offset + finding.end
                    yield finding._replace(
                        start=matches[offset + finding.start].start(),
                        end=matches[last_end - 1].end(),
                    )

    def _notices(self, words: tuple[str, ...]) -> list[_Finding]:
        """Return the notices in a block, with spans as word offsets. Each match is masked before re-ranking."""
        block, notices = list(words), []
        while not self.cues.isdisjoint(block):
            findings = (
                self._compare(block, *candidate) for candidate in self._rank(block)
            )
            matches = [
                finding
                for finding in findings
                if finding.similarity >= self.min_similarity
            ]
            if not matches:
                break
            best = max(
                matches,
                key=lambda finding: (finding.end - finding.start)
                * (2 * finding.similarity - 1),
            )
            block[best.start : best.end] = [""] * (best.end - best.start)
            notices.append(best)
        return sorted(notices, key=lambda finding: finding.start)

    def _rank(self, block: list[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for the top templates on the full block or the words near its cues.

        On the full block, the few bytes saved by a one-line template would be lost in entropy coding noise.
        """
        cue_indices = (i for i, word in enumerate(block) if word in self.cues)
        nearby_indices = {
            i + offset
            for i in cue_indices
            for offset in range(-_PROXIMITY_WORDS, _PROXIMITY_WORDS + 1)
        }
        candidates = {}
        for words in (
            block,
            [word for i, word in enumerate(block) if i in nearby_indices],
        ):
            data = _spelled(words)
            baseline_size = len(self.alone.compress(data))
            saved_bytes = (
                baseline_size - len(compressor.compress(data))
                for compressor in self.compressors
            )
            candidates.update(
                nlargest(_MAX_CANDIDATES, enumerate(saved_bytes), key=itemgetter(1))
            )
        return sorted(candidates.items())

    def _compare(
        self, block: list[str], template_idx: int, saved_bytes: int
    ) -> _Finding:
        template_words = self.wordings[template_idx]
        start, end = _find_best_span(template_words, block)
        matcher = SequenceMatcher(
            None, template_words, block[start:end], autojunk=False
        )
        edits = (ranges for tag, *ranges in matcher.get_opcodes() if tag != "equal")
        changes = [
            (template_words[i1:i2], block[start + j1 : start + j2])
            for i1, i2, j1, j2 in edits
        ]
        changes += [
            ([], [word])
            for word in block[max(start - _NEGATION_WINDOW, 0) : start]
            if word in NEGATIONS
        ]
        verdict = (
            "altered"
            if any(_changes_meaning(*change) for change in changes)
            else "reworded" if changes else "exact"
        )
        differences = [
            (" ".join(expected), " ".join(found)) for expected, found in changes
        ]
        return _Finding(
            self.licenses[template_idx],
            verdict,
            start,
            end,
            saved_bytes,
            matcher.ratio(),
            differences,
        )


@cache
def _get_scanner(
    templates: tuple[Template, ...], cue_words: tuple[str, ...], min_similarity: float
) -> _Scanner:
    return _Scanner(templates, cue_words, min_similarity)


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SPELLINGS.get(word, word)


def _spelled(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _spelled(template_words).rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=dictionary)


def _find_best_span(template_words: list[str], block: list[str]) -> tuple[int, int]:
    """Return the block's highest-scoring span, scoring +1 per matched word and -0.5 per unmatched word."""
    best, score, start, end = (0, 0, 0), 0, 0, 0
    for _, match_start, size in SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()[:-1]:
        score -= (match_start - end) / 2
        if score <= 0:
            score, start = 0, match_start
        score, end = score + size, match_start + size
        best = max(best, (score, start, end))
    return best[1:]


def _changes_meaning(expected: list[str], found: list[str]) -> bool:
    """Return whether a difference changes the meaning. Inserted numbers are treated as clause numbering."""
    return not (LICENSE_NAME_WORDS | NEGATIONS).isdisjoint(expected + found) or any(
        word[0].isdigit() for word in expected
    )
