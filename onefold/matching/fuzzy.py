"""Fuzzy matching for cases the exact match key misses: misspelled names, missing SSNs and nicknames.

Spellings are deduplicated before comparison, and the results are joined back to the rows at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.matching.records import comparable
from onefold.operators.edit_join import AbsoluteEditTolerance, edit_distance_join
from onefold.operators.pairs import find_co_occurring_pairs, filter_multi_value_groups
from onefold.operators.similarity import find_similar_pairs
from onefold.operators.skew import salted_join
from onefold.sources.scratch import materialize

MISSPELLING_TOLERANCE = AbsoluteEditTolerance(2)


def find_surname_variants(silver: DataFrame) -> DataFrame:
    """Return pairs of similar surname spellings that share a birth date and SSN, with their row counts."""
    blocking_keys = ["date_of_birth", "ssn_last4"]
    multi_surname_rows = filter_multi_value_groups(
        silver.select(*map(comparable, [*blocking_keys, "last_name"])),
        blocking_keys,
        "last_name",
    )
    spellings = multi_surname_rows.groupBy(*blocking_keys, "last_name").count()
    similar_pairs = edit_distance_join(
        spellings.toDF(*blocking_keys, "left_surname", "left_rows"),
        spellings.toDF(*blocking_keys, "right_surname", "right_rows"),
        blocking_keys,
        ("left_surname", "right_surname"),
        MISSPELLING_TOLERANCE,
    )
    return similar_pairs.filter("left_surname < right_surname").select(
        *blocking_keys,
        "left_surname",
        "right_surname",
        "distance",
        "left_rows",
        "right_rows",
    )


def find_missing_ssn_matches(silver: DataFrame) -> DataFrame:
    """For each row without an SSN, return the closest match key that has one and the number of candidate keys.

    A candidate has the same birth date, a similar full name, and the same surname or ZIP.
    Surname and ZIP matches are aggregated separately, so a name's candidates are not duplicated for each of its ZIPs.
    """
    person_columns = ["date_of_birth", "first_name", "last_name"]
    members = silver.select(
        "id", "ssn_last4", *map(comparable, [*person_columns, "zip_code", "match_key"])
    )
    members = members.dropna(subset=person_columns)
    missing_ssn = materialize(
        members.filter("ssn_last4 IS NULL").select("id", *person_columns, "zip_code")
    )
    candidates = materialize(
        _find_candidate_keys(
            missing_ssn,
            members.dropna(subset=["ssn_last4", "match_key"]),
            person_columns,
        )
    )

    surname_matches = candidates.filter("route = 'surname'")
    surname_match_flags = surname_matches.select(
        *person_columns, "match_key", F.lit(True).alias("already")
    )
    zip_matches = salted_join(
        candidates.filter("route = 'zip'"),
        surname_match_flags,
        [*person_columns, "match_key"],
        "left",
    )
    closest_match = F.min(F.struct("distance", "match_key"))
    surname_summary = surname_matches.groupBy(*person_columns).agg(
        closest_match.alias("by_surname"), F.count("*").alias("surname_keys")
    )
    zip_summary = zip_matches.groupBy(
        *person_columns, F.col("shared").alias("zip_code")
    ).agg(
        closest_match.alias("by_zip"),
        F.count_if(F.isnull("already")).alias("further_keys"),
    )

    joined = salted_join(missing_ssn, surname_summary, person_columns, "left")
    joined = salted_join(
        joined,
        zip_summary,
        [*person_columns, "zip_code"],
        "left",
        skewed_like=missing_ssn,
    )
    return joined.withColumn("best", F.least("by_surname", "by_zip")).selectExpr(
        "id",
        "best.match_key AS matched_key",
        "best.distance AS distance",
        "coalesce(surname_keys, 0) + coalesce(further_keys, 0) AS candidate_keys",
    )


def _find_candidate_keys(
    missing_ssn: DataFrame, with_ssn: DataFrame, person_columns: list[str]
) -> DataFrame:
    """Return each candidate `match_key` with its minimum `distance`, per person and surname or ZIP block."""
    blocking_keys = ["date_of_birth", "route", "shared"]
    # When surnames are equal, the edit distance between full names equals that between first names.
    routes = F.expr(
        "stack(2, 'surname', last_name, first_name, 'zip', zip_code, concat(first_name, ' ', last_name))"
    ).alias("route", "shared", "name")
    queries = materialize(missing_ssn.select(*person_columns, routes).distinct())
    candidates = with_ssn.select(
        "date_of_birth", "match_key", routes
    ).withColumnRenamed("name", "known_name")
    candidates = materialize(
        salted_join(
            candidates,
            queries.select(blocking_keys).distinct(),
            blocking_keys,
            "left_semi",
        ).distinct()
    )

    similar_names = edit_distance_join(
        queries,
        candidates.drop("match_key").distinct(),
        blocking_keys,
        ("name", "known_name"),
        MISSPELLING_TOLERANCE,
    )
    matches = salted_join(
        candidates, materialize(similar_names), [*blocking_keys, "known_name"]
    )
    return matches.groupBy(*person_columns, "route", "shared", "match_key").agg(
        F.min("distance").alias("distance")
    )


def find_first_name_variants(silver: DataFrame) -> DataFrame:
    """Return pairs of first names recorded for the same person, classified as `initial`, `typo` or `other`."""
    names = silver.filter("ssn_last4 IS NOT NULL").select(
        comparable("match_key"), comparable("first_name")
    )
    pairs = (
        find_co_occurring_pairs(names, "match_key", "first_name")
        .groupBy("left", "right")
        .count()
    )

    def is_initial_of(initial_column: str, name_column: str) -> Column:
        return F.col(initial_column) == F.concat(
            F.substring(name_column, 1, 1), F.lit(".")
        )

    kind = (
        F.when(
            is_initial_of("left", "right") | is_initial_of("right", "left"), "initial"
        )
        .when(F.levenshtein("left", "right", 1) == 1, "typo")
        .otherwise("other")
    )
    return pairs.withColumn("kind", kind).toDF(
        "left_name", "right_name", "member_count", "kind"
    )


def find_similar_members(gold: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return pairs of golden records whose concatenated name, birth date and ZIP are similar. No field has to match exactly."""
    space = F.lit(" ")
    birth_date = F.col("date_of_birth").cast("string")
    profile = F.lower(
        F.concat("first_name", space, "last_name", space, birth_date, space, "zip_code")
    )
    profiles = materialize(
        gold.groupBy(profile.alias("profile"))
        .agg(F.min("golden_id").alias("golden_id"))
        .dropna()
    )
    pairs = find_similar_pairs(profiles.select("profile"), threshold).toDF(
        "left_profile", "right_profile", "similarity"
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            profiles.toDF(f"{side}_profile", f"{side}_golden_id"), f"{side}_profile"
        )
    return pairs.select(
        "left_profile",
        "right_profile",
        "left_golden_id",
        "right_golden_id",
        "similarity",
    )
