"""Entity resolution: group customer accounts into persons and households."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.text import match_key
from tillhouse.operators.components import label_components, build_edges_by_shared_value
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup, star_join
from tillhouse.operators.similar_text import find_similar_pairs
from tillhouse.storage.scratch import materialize

ADDRESS_KEYS = ("city_id", "address_key")

CHARS_PER_TYPO = 4
"""Characters per allowed typo in a first or last name. Shorter names, such as Tim and Tom, must match exactly."""


def with_match_keys(customers: DataFrame) -> DataFrame:
    """Drop rows without a customer ID and add normalized match keys, which are null for blanks and placeholders."""
    first_key = match_key("first_name")
    last_key = match_key("last_name")
    return customers.filter(all_not_null("customer_id")).withColumns(
        {
            "first_key": first_key,
            "initial_key": F.nullif(
                F.rtrim(match_key("middle_initial"), F.lit(". ")), F.lit("")
            ),
            "last_key": last_key,
            "name_key": F.concat(first_key, F.lit(" "), last_key),
            "address_key": F.nullif(match_key("address"), F.lit("unknown")),
        }
    )


def find_duplicate_pairs(customers: DataFrame) -> DataFrame:
    """Find all account pairs at the same address whose full names are within an edit distance of two.

    Each distinct name is compared once per address, regardless of how many accounts share it.
    """
    match_cols = [*ADDRESS_KEYS, "name_key"]
    accounts = materialize(
        with_match_keys(customers)
        .select("customer_id", *match_cols)
        .dropna()
        .distinct()
    )
    name_counts = accounts.groupBy(*match_cols).count()
    exact_matches = name_counts.filter("count > 1").select(
        *match_cols, F.col("name_key").alias("other"), F.lit(0).alias("distance")
    )
    fuzzy_matches = find_similar_pairs(name_counts, ADDRESS_KEYS, "name_key").select(
        *(f"a.{name}" for name in ADDRESS_KEYS),
        F.least("a.name_key", "b.name_key").alias("name_key"),
        F.greatest("a.name_key", "b.name_key").alias("other"),
        "distance",
    )
    left_matches = lookup(
        accounts,
        materialize(exact_matches.union(fuzzy_matches.distinct())),
        match_cols,
        "inner",
    ).selectExpr(
        *ADDRESS_KEYS, "other AS name_key", "customer_id AS partner_id", "distance"
    )
    id_cols = ("customer_id", "partner_id")
    return (
        lookup(left_matches, accounts, match_cols, "inner")
        .filter("partner_id < customer_id OR partner_id > customer_id AND distance > 0")
        .groupBy(
            F.least(*id_cols).alias("customer_a"),
            F.greatest(*id_cols).alias("customer_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )


def resolve_households(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign each account to a household: a connected component of accounts linked by surname and address."""
    records = with_match_keys(union_all([customers, updates]))
    edges = build_edges_by_shared_value(
        records, "customer_id", [*ADDRESS_KEYS, "last_key"]
    )
    members = label_components(
        records.select("customer_id").distinct(), "customer_id", edges, "household_id"
    )
    multi_account_households = (
        members.groupBy("household_id")
        .agg(F.count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    return lookup(members, multi_account_households, "household_id").select(
        "customer_id",
        "household_id",
        F.coalesce("accounts", F.lit(1)).alias("household_size"),
    )


def resolve_persons(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``person_id``, the smallest ID among that person's accounts.

    Two accounts match if they have ever had the same address and, at that address, the same initial and
    either the same name apart from typos or the same first name (a surname change). Accounts without an
    initial are linked to accounts with one only if all their matches agree on it. Matching uses every
    historical address, so it handles address changes.
    """
    all_records = with_match_keys(union_all([customers, updates]))
    match_records = materialize(
        all_records.select(
            "customer_id",
            *ADDRESS_KEYS,
            "name_key",
            "first_key",
            "last_key",
            "initial_key",
        )
        .dropna(subset=[*ADDRESS_KEYS, "first_key"])
        .distinct()
    )
    # Link exact matches directly, and fuzzy match only one representative account from each set.
    named_records = match_records.filter(all_not_null("name_key")).fillna(
        "", "initial_key"
    )
    match_cols = [*ADDRESS_KEYS, "name_key", "first_key", "last_key", "initial_key"]
    representatives = named_records.groupBy(*match_cols).agg(
        F.min("customer_id").alias("customer_id")
    )
    fuzzy_matches = materialize(
        find_similar_pairs(representatives, ADDRESS_KEYS, "name_key").filter(
            _alike("first_key") & _alike("last_key")
        )
    )
    confirmed_edges = [
        build_edges_by_shared_value(named_records, "customer_id", match_cols),
        build_edges_by_shared_value(
            match_records, "customer_id", [*ADDRESS_KEYS, "first_key", "initial_key"]
        ),
        fuzzy_matches.filter("a.initial_key = b.initial_key").selectExpr(
            "a.customer_id node", "b.customer_id neighbour"
        ),
    ]
    accounts = all_records.select("customer_id").distinct()
    groups = materialize(
        label_components(accounts, "customer_id", union_all(confirmed_edges), "group")
    )
    return label_components(
        groups,
        "group",
        _unambiguous_links(groups, match_records, fuzzy_matches),
        "person_id",
    ).drop("group")


def _alike(name_field: str) -> Column:
    """Check whether a name field of ``a`` and ``b`` matches within the typo tolerance for its length."""
    left = F.col(f"a.{name_field}")
    right = F.col(f"b.{name_field}")
    # A transposition has a Levenshtein distance of two but counts as one typo.
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    typo_count = F.levenshtein(left, right) - is_anagram.cast("int")
    return typo_count * CHARS_PER_TYPO <= F.greatest(F.length(left), F.length(right))


def _unambiguous_links(
    groups: DataFrame, match_records: DataFrame, fuzzy_matches: DataFrame
) -> DataFrame:
    """Return edges from groups with a missing initial to their matching groups, if all known initials agree."""
    missing_initial_matches = fuzzy_matches.filter(
        "(a.initial_key = '') <> (b.initial_key = '')"
    ).selectExpr(
        "IF(a.initial_key = '', a, b).customer_id AS bare_id",
        "IF(a.initial_key = '', b, a).customer_id AS full_id",
        "greatest(a.initial_key, b.initial_key) AS initial_key",
    )
    group_lookups = {
        "bare_id": groups.toDF("bare_id", "node"),
        "full_id": groups.toDF("full_id", "neighbour"),
    }
    edges = materialize(star_join(missing_initial_matches, group_lookups))
    group_initials = lookup(match_records, groups, "customer_id").select(
        F.col("group").alias("node"), "initial_key"
    )
    initials_by_node = group_initials.union(
        edges.select(*group_initials.columns)
    ).groupBy("node")
    unambiguous_nodes = initials_by_node.agg(
        (F.min("initial_key") == F.max("initial_key")).alias("agree")
    ).filter("agree")
    return edges.join(unambiguous_nodes, "node", "left_semi")
