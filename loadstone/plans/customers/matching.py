"""Fuzzy matching of customer records that refer to the same person.

Names are not unique, so a name match is not enough. Two records match if they share a birth date or
address and their names are equal apart from case, accents, word order and one typo in each. Records
with conflicting birth dates are never merged, even through transitive matches.

Matching names have the same letters after at most one deletion from each. The blocking key combines
those letters with the birth date or house key, which keeps blocks small even for common names and default
dates. The house key only generates candidates: addresses match if one contains every token of the other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.text import plain_words
from loadstone.operators.buckets import find_matching_pairs
from loadstone.operators.graph import connected_components
from loadstone.operators.nested import compute_once
from loadstone.operators.skew import lookup_join
from loadstone.plans.customers.linking import assign_groups
from loadstone.workspace import truncate_lineage

MAX_EDIT_DISTANCE = 2
MIN_LETTERS_PER_EDIT = 6

# Earlier birth dates are placeholder values from legacy systems.
EARLIEST_BIRTH_DATE = "1900-01-02"

# Generic address terms that do not identify a location.
ADDRESS_STOP_WORDS = "avenue ave boulevard blvd district dist drive dr lane ln no number quay road rd street st ward"


def match_similar(customers: DataFrame) -> DataFrame:
    """Label each ``custid`` with the minimum ID (``person_id``) and number of IDs matched to the same person."""
    attributes = truncate_lineage(_extract_match_attributes(customers))

    # Deduplicate so records with identical match attributes are compared only once, under their minimum ID.
    deduplicated = truncate_lineage(
        attributes.groupBy("claim").agg(F.min("custid").alias("id"))
    )
    exact_pairs = lookup_join(attributes, deduplicated, ["claim"], "inner").select(
        "custid", "id"
    )

    candidates = deduplicated.select("id", "claim.*").select(
        F.explode(_name_blocking_keys()).alias("letters"), "*"
    )
    candidates = candidates.select(
        F.xxhash64("letters", "fact").alias("bucket"),
        F.struct("id", "name", "born", "place").alias("item"),
    )
    fuzzy_pairs = find_matching_pairs(candidates, _is_same_person).select(
        "a.id", "b.id"
    )
    edges = _split_by_birth_date(
        connected_components(exact_pairs.union(fuzzy_pairs)).toDF(
            "custid", "component"
        ),
        attributes,
    )
    return assign_groups(customers, edges).toDF("custid", "person_id", "id_count")


def _extract_match_attributes(customers: DataFrame) -> DataFrame:
    """Emit a ``claim`` struct per blocking value (birth date or house key) for each record with a name.

    Each struct holds the normalized name and birth date, plus the address tokens for a house key.
    """
    address_tokens = F.filter(
        plain_words(F.col("address")),
        lambda token: ~token.isin(ADDRESS_STOP_WORDS.split()),
    )
    normalized = F.struct(
        F.array_join(plain_words(F.col("custname")), " ").alias("name"),
        address_tokens.alias("place"),
        F.when(F.col("birth_date") >= EARLIEST_BIRTH_DATE, F.col("birth_date")).alias(
            "born"
        ),
    )
    records = (
        compute_once(customers, "plain", normalized)
        .select("custid", "plain.*")
        .where(F.col("name") != "")
    )

    def build_attributes(blocking_value: Column, address_tokens: Column) -> Column:
        return F.struct(
            "name", "born", blocking_value.alias("fact"), address_tokens.alias("place")
        )

    by_date = build_attributes(
        F.col("born").cast("string"), F.array().cast("array<string>")
    )
    by_house = build_attributes(
        _extract_house_key(F.array_join("place", " ")),
        F.sort_array(F.array_distinct("place")),
    )
    return records.select(
        "custid", F.explode(F.array(by_date, by_house)).alias("claim")
    ).where("claim.fact != ''")


def _split_by_birth_date(members: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return edges within each component; where birth dates conflict, link only IDs with the same dates."""
    by_customer = attributes.where(F.col("claim.born").isNotNull()).groupBy("custid")
    birth_dates = by_customer.agg(
        F.struct(F.min("claim.born"), F.max("claim.born")).alias("dates")
    )
    members = truncate_lineage(members.join(birth_dates, "custid", "left"))
    conflicts = (
        members.groupBy("component")
        .agg((F.min("dates") != F.max("dates")).alias("mixed"))
        .where("mixed")
    )
    resolvable = lookup_join(members, conflicts, ["component"]).where(
        F.col("mixed").isNull() | F.col("dates").isNotNull()
    )
    persons = resolvable.select(
        "custid",
        F.struct("component", F.when(F.col("mixed"), F.col("dates"))).alias("person"),
    )
    canonical_ids = persons.groupBy("person").agg(F.min("custid").alias("least"))
    return lookup_join(persons, canonical_ids, ["person"], "inner").select(
        "custid", "least"
    )


def _extract_house_key(address: Column) -> Column:
    """Extract the house number and the adjacent word on either side, ignoring floors and wards."""
    number_first = F.regexp_substr(address, F.lit(r"[0-9]\S* \p{L}+"))
    number_last = F.regexp_substr(address, F.lit(r"\p{L}++ [0-9]\S*"))
    return F.coalesce(
        number_first, F.array_join(F.reverse(F.split(number_last, " ")), " ")
    )


def _name_blocking_keys() -> Column:
    """Return order-independent hashes of the name's letters and of each single-deletion variant."""
    char_hashes = F.transform(
        F.split(F.replace("name", F.lit(" ")), ""),
        lambda char: F.hash(char).cast("bigint"),
    )
    return F.aggregate(
        char_hashes,
        F.lit(0).cast("bigint"),
        lambda acc, char_hash: acc + char_hash,
        lambda total: F.transform(
            F.array_union(char_hashes, F.array(F.lit(0))),
            lambda char_hash: total - char_hash,
        ),
    )


def _is_same_person(a: Column, b: Column) -> Column:
    def sort_tokens(name: Column) -> Column:
        return F.array_join(F.sort_array(F.split(name, " ")), " ")

    names = (a["name"], b["name"])
    edit_distance = F.least(
        F.levenshtein(*names), F.levenshtein(*map(sort_tokens, names))
    )
    max_distance = F.least(
        F.lit(MAX_EDIT_DISTANCE),
        F.greatest(*map(F.length, names)) / MIN_LETTERS_PER_EDIT,
    )
    addresses = (a["place"], b["place"])
    same_address = F.array_size(F.array_intersect(*addresses)) == F.least(
        *map(F.array_size, addresses)
    )
    return (
        F.coalesce(a["born"] == b["born"], F.lit(True))
        & same_address
        & (edit_distance <= max_distance)
    )
