"""Suggest directory accounts for legacy employees that lack a usable external-id link.

Record linkage in the Fellegi-Sunter style, learned from the records that
are already linked:

1. Blocking. Candidate (employee, account) pairs come from equi-joins on
   four keys - full name, login stem (first initial + surname), mail stem
   (first.last) and phone digits - so no pair is formed without a shared key
   and no group is cross-joined.
2. Features. Each pair gets agreement flags: first name, last name, phone,
   mail stem and login stem.
3. Learning. Over linked employees, candidate pairs whose external ids
   match are true matches and the rest non-matches; per feature,
   ``m = P(agree | match)`` and ``u = P(agree | non-match)`` are counted
   (add-one smoothed). People who share a name agree with the same accounts,
   so each distinct name is compared once and counts for all who bear it.
   The number of pairs would grow with the square of a common name.
   The weights are a handful of numbers.
4. Scoring. A pair's score is the sum of ``log2(m/u)`` for agreeing and
   ``log2((1-m)/(1-u))`` for disagreeing features; pairs above ``min_score``
   are suggested, ranked per employee.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions import guid_text, text_key
from rostermill.plans.staging import PHONE_COLUMNS
from rostermill.session import materialize
from rostermill.sources.directory import STAFF_CONTAINER, staff_objects

FEATURES = ["first_name", "last_name", "phone", "mail_stem", "login_stem"]
# Keys that bring a person and an account together: columns p_<key> and a_<key>.
NAME_KEYS = ["name", "login", "mail"]
NAME_COLUMNS = ["first", "last", *NAME_KEYS]


def _norm(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def _letters(c: Column) -> Column:
    return F.nullif(F.regexp_replace(c, r"[^\p{L}]", ""), F.lit(""))


def _digits(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    number = F.regexp_replace(F.lower(c), r"(?s)(x|#).*", "")  # without the extension
    d = F.regexp_replace(number, r"[^0-9]", "")
    return F.when(F.length(d) >= 10, F.substring(d, -10, 10))


def _people(legacy: DataFrame) -> DataFrame:
    first, last = _norm("first_name"), _norm("last_name")
    phones = F.array_sort(F.array_distinct(F.filter(F.array(*[_digits(c) for c in PHONE_COLUMNS]), lambda x: x.isNotNull())))
    return legacy.select(
        F.col("id").alias("old_id"), "external_id", text_key("external_id").alias("ext_key"),
        first.alias("p_first"), last.alias("p_last"), phones.alias("p_phones"),
        F.concat(first, F.lit("|"), last).alias("p_name"),
        _letters(F.concat(F.substring(first, 1, 1), last)).alias("p_login"),
        F.concat_ws(".", _letters(first), _letters(last)).alias("p_mail"))


def _accounts(export: DataFrame, base_dn: str) -> DataFrame:
    local = F.lower(F.split(F.col("mail"), "@").getItem(0))
    first, last = _norm("given_name"), _norm("surname")
    return staff_objects(
        export, base_dn, F.lower("account_name").alias("username"), text_key("external_id").alias("a_ext_key"),
        first.alias("a_first"), last.alias("a_last"), _digits("telephone").alias("a_phone"),
        F.concat(first, F.lit("|"), last).alias("a_name"),
        _letters(F.regexp_replace(F.lower("account_name"), "[0-9]+$", "")).alias("a_login"),
        F.nullif(F.regexp_replace(local, "[0-9]+$", ""), F.lit("")).alias("a_mail"),
    ).withColumn("object_guid", guid_text("object_guid"))


def _agree(key: str) -> Column:
    return F.coalesce(F.col(f"p_{key}") == F.col(f"a_{key}"), F.lit(False))


def _share_name() -> Column:
    return reduce(lambda x, y: x | y, [_agree(k) for k in NAME_KEYS])


def _same_names(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs that share a full name, login stem or mail stem, each pair once."""
    found, parts = F.lit(False), []
    for key in NAME_KEYS:
        parts.append(people.join(accounts, F.col(f"p_{key}") == F.col(f"a_{key}")).where(~found))
        found = found | _agree(key)
    return reduce(DataFrame.unionByName, parts)


def _same_phone(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs that share a phone number; ``people`` have one row per number."""
    return people.join(accounts, F.col("p_phone") == F.col("a_phone"))


def _features(phone: Column) -> dict[str, Column]:
    """Agreement flag of each feature; ``phone`` tells whether the phone numbers agree."""
    return {"first_name": _agree("first"), "last_name": _agree("last"), "phone": phone,
            "mail_stem": _agree("mail"), "login_stem": _agree("login")}


def _phone_listed() -> Column:
    return F.coalesce(F.array_contains("p_phones", F.col("a_phone")), F.lit(False))


def _tally(pairs: DataFrame, phone: Column) -> dict[str, int]:
    """Number of pairs (``pairs``) and of those that agree in each feature; a row stands for ``p_n * a_n`` pairs."""
    n = F.col("p_n") * F.col("a_n")
    row = pairs.agg(F.sum(n).alias("pairs"), *[F.sum(F.when(flag, n)).alias(f) for f, flag in _features(phone).items()]).first()
    return {k: v or 0 for k, v in row.asDict().items()}


def count_pairs(people: DataFrame, accounts: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """Candidate pairs with equal external ids, and all others, in total and by the features they agree in.

    Counts are over all pairs, but only groups of people and accounts that look the same are joined.
    """
    p_names, a_names = [f"p_{c}" for c in NAME_COLUMNS], [f"a_{c}" for c in NAME_COLUMNS]

    def groups(df: DataFrame, side: str, *columns: str) -> DataFrame:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(f"{side}_n"))

    named = _same_names(groups(people, "p", *p_names), groups(accounts, "a", *a_names))
    numbers = people.withColumn("p_phone", F.explode("p_phones"))
    phoned = _same_phone(groups(numbers, "p", "p_phone", *p_names),
                         groups(accounts.where("a_phone IS NOT NULL"), "a", "a_phone", *a_names))
    linked = groups(people, "p", "ext_key", "p_phones", *p_names).join(
        groups(accounts, "a", "a_ext_key", "a_phone", *a_names), F.col("ext_key") == F.col("a_ext_key"))

    by_name = _tally(named, F.lit(False))
    by_phone = _tally(phoned.where(~_share_name()), F.lit(True))
    both = _tally(phoned.where(_share_name()), F.lit(True))  # counted by name already, but for the phone
    matches = _tally(linked.where(_share_name() | _phone_listed()), _phone_listed())
    total = {k: by_name[k] + by_phone[k] for k in by_name} | {"phone": by_phone["phone"] + both["phone"]}
    return matches, {k: total[k] - matches[k] for k in total}


def learn_weights(matches: dict[str, int], others: dict[str, int]) -> dict[str, tuple[float, float]]:
    """(agree weight, disagree weight) per feature from the counts of ``count_pairs``."""
    weights = {}
    for f in FEATURES:
        m = (matches[f] + 1) / (matches["pairs"] + 2)
        u = (others[f] + 1) / (others["pairs"] + 2)
        weights[f] = (math.log2(m / u), math.log2((1 - m) / (1 - u)))
    return weights


def _score(df: DataFrame, weights: dict[str, tuple[float, float]]) -> Column:
    terms = [F.when(F.col(f"f_{f}"), F.lit(w_agree)).otherwise(F.lit(w_dis))
             for f, (w_agree, w_dis) in weights.items()]
    return reduce(lambda a, b: a + b, terms)


def account_suggestions(legacy: DataFrame, export: DataFrame, base_dn: str = STAFF_CONTAINER,
                        min_score: float = 0.0) -> DataFrame:
    """Scored account suggestions for active legacy employees without a usable link.

    Columns: old_id, external_id, object_guid, username, score, rank (1 = best
    for that employee). Only accounts no legacy record claims are suggested.
    """
    people, accounts = materialize(_people(legacy)), materialize(_accounts(export, base_dn))
    account_keys = accounts.where(F.col("a_ext_key").isNotNull()) \
        .select(F.col("a_ext_key").alias("ext_key")).distinct()
    weights = learn_weights(*count_pairs(people.join(account_keys, "ext_key", "left_semi"), accounts))

    unlinked = people.join(account_keys, "ext_key", "left_anti").drop("ext_key")
    claimed = people.where(F.col("ext_key").isNotNull()).select(F.col("ext_key").alias("a_ext_key")).distinct()
    open_accounts = accounts.join(claimed, "a_ext_key", "left_anti").drop("a_ext_key")
    unlinked, open_accounts = materialize(unlinked), materialize(open_accounts)
    numbers = unlinked.withColumn("p_phone", F.explode("p_phones"))
    pairs = _same_names(unlinked, open_accounts).unionByName(
        _same_phone(numbers, open_accounts).where(~_share_name()).drop("p_phone"))
    flagged = pairs.select("old_id", "external_id", "object_guid", "username",
                           *[flag.alias(f"f_{f}") for f, flag in _features(_phone_listed()).items()])
    scored = flagged.withColumn("score", _score(flagged, weights)).where(F.col("score") > min_score)
    rank = F.row_number().over(Window.partitionBy("old_id").orderBy(F.desc("score"), "object_guid"))
    return scored.select("old_id", "external_id", "object_guid", "username",
                         F.col("score").cast("double").alias("score"),
                         rank.cast("int").alias("rank"))
