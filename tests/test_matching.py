"""Held-out accuracy of account suggestions: hide known links, see if they are found again."""

from pyspark.sql import functions as F

from rostermill.functions import text_key
from rostermill.plans.matching import account_suggestions, count_pairs
from rostermill.sources.directory import directory_accounts
from rostermill.sources.legacy import Sources


def test_hidden_links_are_recovered(spark, sf01):
    s = Sources(spark, sf01)
    legacy = s.legacy_employee
    accounts = directory_accounts(s.directory_export).select(text_key("external_id").alias("k"),
                                                             "object_guid")
    truth = (legacy.where(F.col("status") == "A")
             .join(accounts, text_key(legacy["external_id"]) == accounts["k"])
             .select(F.col("id").alias("old_id"), "object_guid"))
    hidden = truth.select("old_id").distinct().where(F.xxhash64("old_id") % 5 == 0) \
        .withColumn("hide", F.lit(True))
    masked = (legacy.join(hidden, legacy["id"] == hidden["old_id"], "left")
              .withColumn("external_id", F.when(F.col("hide"), F.lit(None)).otherwise(F.col("external_id")))
              .select(*legacy.columns))
    best = account_suggestions(masked, s.directory_export).where(F.col("rank") == 1)
    n_hidden = hidden.count()
    suggested = best.join(hidden, "old_id").count()
    correct = best.join(truth, ["old_id", "object_guid"]).count()
    assert n_hidden > 100
    assert correct / suggested >= 0.9
    assert correct / n_hidden >= 0.7


def test_suggestions_rank_per_employee(spark, sf001):
    s = Sources(spark, sf001)
    out = account_suggestions(s.legacy_employee, s.directory_export)
    firsts = out.where(F.col("rank") == 1).groupBy("old_id").count().where(F.col("count") > 1)
    assert firsts.count() == 0
    assert out.where(F.col("score") <= 0).count() == 0


def _people_and_accounts(spark, n, first, last):
    """``n`` linked records and accounts with the names and phones that the SQL expressions over ``id`` give."""
    people = spark.range(n).selectExpr(
        "id old_id", "concat('p', id) ext_key", f"{first} p_first", f"{last} p_last", f"concat({first}, '|', {last}) p_name",
        f"concat(left({first}, 1), {last}) p_login", f"concat({first}, '.', {last}) p_mail", "array(cast(id % 5 AS string)) p_phones")
    accounts = spark.range(n).selectExpr(
        "concat('g', id) object_guid", "concat('p', id) a_ext_key", f"{first} a_first", f"{last} a_last",
        f"concat({first}, '|', {last}) a_name", f"concat(left({first}, 1), {last}) a_login",
        f"if(id % 4 = 0, NULL, concat({first}, '.', {last})) a_mail", "cast(id % 3 AS string) a_phone")
    return people, accounts


def test_pairs_are_counted_as_if_each_was_compared(spark):
    people, accounts = _people_and_accounts(spark, 40, "element_at(array('ann', 'amy', 'bo'), cast(id % 3 + 1 AS int))",
                                            "if(id % 7 = 0, NULL, if(id % 2 = 0, 'lee', 'ray'))")
    matches, others = count_pairs(people, accounts)
    expected = {True: dict.fromkeys(matches, 0), False: dict.fromkeys(matches, 0)}
    same = lambda x, y: x is not None and x == y
    found = accounts.collect()
    for p in people.collect():
        for a in found:
            agree = {"first_name": same(p.p_first, a.a_first), "last_name": same(p.p_last, a.a_last), "phone": a.a_phone in p.p_phones,
                     "mail_stem": same(p.p_mail, a.a_mail), "login_stem": same(p.p_login, a.a_login)}
            if same(p.p_name, a.a_name) or agree["login_stem"] or agree["mail_stem"] or agree["phone"]:
                counts = expected[p.ext_key == a.a_ext_key]
                counts["pairs"] += 1
                for feature, agrees in agree.items():
                    counts[feature] += agrees
    assert (matches, others) == (expected[True], expected[False])


def test_a_common_name_is_compared_once(spark):
    n = 200_000  # 40 billion pairs of people and accounts
    matches, others = count_pairs(*_people_and_accounts(spark, n, "'ann'", "'lee'"))
    assert matches["pairs"] == n and others["pairs"] == n * n - n
