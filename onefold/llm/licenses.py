"""License detection based on German, Manabe and Inoue, "A sentence-matching method" (2010).

Each text is split into sentences. Legal sentences are normalised and tagged with the ID of the catalog
pattern they match, and the ID sequence is matched against an ordered list of rules. Order matters:
the same three clauses indicate a different BSD license when followed by a fourth, and a license
named between the title and the end of another license's text is only a mention, so it is not reported.
The scan uses only row-level Spark SQL expressions, so it needs no shuffle or Python UDFs.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import bind, case_when
from onefold.llm.columns import sanitize_text, with_struct_fields
from onefold.llm.license_catalog import (
    COMMON_LICENSES,
    GAP,
    PROSE,
    LICENSE_TERM_PATTERNS,
    LicenseCatalog,
)

# ID assigned to legal sentences that match no catalog pattern.
UNKNOWN = "unknown"

# Split at terminal punctuation followed by whitespace (except in cases like "v. 2.0" or "Inc. nor"), at a colon at
# the end of a line, and before a line that is blank apart from comment markers or that starts a notice. Other
# newlines are treated as line wrapping. Starting the regex with a single character class keeps matching fast.
_COMPANY_IN_SENTENCE = r"(?=[\s#*/]++\p{Ll})(?<=(?:Inc|Ltd|Corp|Co)\.)"
_SENTENCE_END = (
    rf"[.!?:\n](?:(?<=[.!?])(?<!\b[vV]\.)(?!{_COMPANY_IN_SENTENCE})\s|(?<=:)[ \t\r]*+\n"
    r"|(?<=\n)[ \t\r#*/;-]*+(?:\n|(?=Copyright|SPDX|Licen[cs]ed |Released |All [rR]ights)))"
)


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES
) -> DataFrame:
    """Scan the full text of each document and add license columns.

    - `licenses`: the distinct licenses whose rules match, in order of appearance.
    - `license_terms`: the most restrictive category among them. It is `unclear` if the legal sentences match
      no rule (e.g. a partial license or a negated notice), and `none` if there are no legal sentences.
    - `license_sentences`: the IDs of the legal sentences in order, with `unknown` for those not in the catalog.

    Null or empty texts produce empty arrays. Rows are scanned independently.
    """
    fragments = F.split(sanitize_text(), _SENTENCE_END)
    # Drop list markers such as "2." so they do not separate consecutive clauses.
    sentences = F.filter(fragments, lambda fragment: fragment.rlike(r"\p{L}{2}"))
    sentence_ids = F.transform(
        sentences, lambda sentence: _classify_sentence(sentence, catalog)
    )
    scan_result = bind(sentence_ids, lambda ids: _match_license_rules(ids, catalog))
    return with_struct_fields(
        docs, scan_result, ["licenses", "license_terms", "license_sentences"]
    )


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence for matching against the catalog patterns."""
    lowercased = F.lower(F.replace(sentence, F.lit("©"), F.lit(" copyright ")))
    cleaned = F.trim(F.regexp_replace(lowercased, r"[^\p{L}0-9]+", " "))
    return F.replace(cleaned, F.lit("licence"), F.lit("license"))


def _first_match(text: Column, patterns: dict[str, str], default: Column) -> Column:
    return case_when(
        ((text.rlike(pattern), name) for name, pattern in patterns.items()), default
    )


def _classify_sentence(sentence: Column, catalog: LicenseCatalog) -> Column:
    whole_word_patterns = {
        name: rf"\b(?:{pattern})\b" for name, pattern in catalog.sentences.items()
    }
    sentence_id = bind(
        normalise_sentence(sentence),
        lambda text: _first_match(
            text, whole_word_patterns, _classify_unmatched_sentence(text)
        ),
    )
    return F.when(sentence.rlike(f"(?is){catalog.cue}"), sentence_id).otherwise(PROSE)


def _classify_unmatched_sentence(text: Column) -> Column:
    """Return `UNKNOWN` if an unmatched sentence explicitly mentions licensing or copyright, otherwise `PROSE`."""
    is_legal = text.rlike(
        r"\b(?:licensed|under .{0,200}license|license identifier|copyright)\b"
    )
    return F.when(is_legal, UNKNOWN).otherwise(PROSE)


def _build_rule_pattern(rule_spec: str) -> str:
    """Convert a rule to a regex over sentence IDs serialised as `<one><two>`.

    A gap cannot span a repeat of the sentence that precedes it. This stops a truncated license from matching
    into the next copy, and keeps matching linear no matter how often a text repeats its title.
    """
    return "".join(
        (
            f"(?:(?!<{previous}>).)*?"
            if token == GAP
            else f"(?:<{token.rstrip('?')}>){'?' * token.endswith('?')}"
        )
        for previous, token in pairwise(["", *rule_spec.split()])
    )


def _match_license_rules(sentence_ids: Column, catalog: LicenseCatalog) -> Column:
    def apply_rule(sequence: Column, rule: tuple[str, str]) -> Column:
        name, rule_spec = rule
        return F.regexp_replace(sequence, _build_rule_pattern(rule_spec), f"[{name}]")

    def build_result(licenses: Column) -> Column:
        default_terms = F.when(F.size(legal_ids) > 0, "unclear").otherwise("none")
        terms = bind(
            F.array_join(licenses, " "),
            lambda names: _first_match(names, LICENSE_TERM_PATTERNS, default_terms),
        )
        return F.struct(
            licenses.alias("licenses"),
            terms.alias("terms"),
            legal_ids.alias("sentences"),
        )

    legal_ids = F.array_remove(sentence_ids, PROSE)
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    collapsed = F.regexp_replace(sequence, f"<{PROSE}[<>{PROSE}]*>", f"<{PROSE}>")
    matched_licenses = F.regexp_extract_all(
        reduce(apply_rule, catalog.rules, collapsed), F.lit(r"\[([^\]]+)\]")
    )
    return bind(F.array_distinct(matched_licenses), build_result)
