"""Fuzzy-match unknown booking usernames to accounts within an edit distance of one.

Blocking keys replace pairwise comparison. Both sides emit keys that match exactly when the names
are within one edit, accounts are counted per key, and each username sums the counts for its keys.
The cost is linear in the number of names, however similar they are.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.operators.skew import salted_join, repartition_for_explode
from crewload.operators.validation import find_unknown_usernames

_PADDING = " \t\N{NO-BREAK SPACE}"
_DIGEST_LENGTH = 64


def _normalize_name(column: str) -> Column:
    """Trim padding and lowercase ASCII letters."""
    return F.translate(
        F.btrim(column, F.lit(_PADDING)), ascii_uppercase, ascii_lowercase
    )


def _build_blocking_keys(
    names: DataFrame, longer_relation: str, shorter_relation: str
) -> DataFrame:
    """Build the blocking keys ``(text, relation, place)`` for each normalized name in ``plain``.

    Names that differ by a substitution match once that position is deleted from both. Names that
    differ by an insertion match once the extra character is deleted from the longer one; deleting
    only the first of a run of repeated characters avoids duplicate matches.
    """

    def build_key(text: str, relation: str, position: str, condition: str) -> str:
        # A long name has many long keys; hashing them keeps the shuffle linear in its length.
        key_text = f"IF(length({text}) < {_DIGEST_LENGTH}, {text}, sha2({text}, 256))"
        fields = f"{key_text} AS text, '{relation}' AS relation, {position} AS place"
        return f"IF({condition}, struct({fields}), NULL)"

    is_run_start = (
        "letter = 1 OR substr(plain, letter, 1) != substr(plain, letter - 1, 1)"
    )
    key_exprs = (
        build_key("plain", "equal", "0", "letter = 0"),
        build_key("plain", shorter_relation, "0", "letter = 0"),
        build_key("cut", "replaced", "letter", "letter > 0"),
        build_key("cut", longer_relation, "0", f"letter > 0 AND ({is_run_start})"),
    )
    return (
        repartition_for_explode(names, *names.columns)
        .selectExpr("*", "explode(sequence(0, length(plain))) AS letter")
        .selectExpr("*", "overlay(plain PLACING '' FROM letter FOR 1) AS cut")
        .selectExpr("*", f"inline(array({', '.join(key_exprs)}))")
        .filter("relation IS NOT NULL")
        .drop("plain", "letter", "cut")
    )


def suggest_accounts(employees: DataFrame, allocations: DataFrame) -> DataFrame:
    """For each unknown username, count the accounts within one edit and suggest the closest.

    Padding and ASCII case are ignored. Ties go to the account that sorts first.
    """
    join_keys = ["text", "relation", "place"]
    unknown_usernames = (
        find_unknown_usernames(employees, allocations)
        .withColumn("plain", _normalize_name("username"))
        .withColumn("letters", F.length("plain"))
    )
    username_keys = _build_blocking_keys(unknown_usernames, "slipped in", "left out")
    accounts = employees.filter("acc IS NOT NULL").select("acc").distinct()
    account_index = (
        _build_blocking_keys(
            accounts.withColumn("plain", _normalize_name("acc")),
            "left out",
            "slipped in",
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("accounts"), F.min("acc").alias("acc"))
    )
    # Force a sort-merge join to prevent a broadcast: size estimates ignore the exploded keys.
    matches = (
        salted_join(username_keys, account_index.hint("merge"), join_keys, "left")
        .groupBy("username", "bookings", "letters")
        .agg(
            F.expr("coalesce(sum(accounts), 0) AS meetings"),
            F.expr(
                "coalesce(sum(accounts) FILTER (WHERE relation = 'equal'), 0) AS equals"
            ),
            F.expr("min(acc) FILTER (WHERE relation = 'equal') AS equal_acc"),
            F.expr("min(acc) AS near_acc"),
        )
    )
    # An exact match also matches one substitution key per character, so subtract those duplicates.
    return matches.selectExpr(
        "username",
        "bookings",
        "meetings - equals * letters AS candidates",
        "coalesce(equal_acc, near_acc) AS suggested_acc",
        "CASE WHEN equals > 0 THEN 0 WHEN meetings > 0 THEN 1 END AS distance",
    )
