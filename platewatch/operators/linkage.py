"""Restaurant record linkage: shared contact details, fuzzy name matching and entity resolution."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from platewatch.algorithms.components import with_component
from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.near_copies import near_copies
from platewatch.algorithms.ordered import with_row_number
from platewatch.algorithms.prefixes import rare_pieces
from platewatch.algorithms.screening import matching
from platewatch.functions.text import (
    address_key,
    jaccard,
    phone_key,
    trigrams,
    extract_words,
)
from platewatch.operators.search_index import count_names
from platewatch.schema import POOR_GRADES
from platewatch.sources.scratch import materialize

# Stop words that a business may add to or drop from its name when it re-registers.
REGISTRATION_WORDS = ("THE", "NEW", "II", "III", "INC", "LLC", "LTD", "CO", "CORP")

# Restaurant attributes required by `permits`.
PERMIT_ATTRIBUTES = ("dba", "building", "street", "zipcode", "phone", "cuisine")

# A phone number shared by more permits than this is treated as a switchboard and down-weighted.
_MAX_PERMITS_PER_PHONE = 4


def _with_contact_keys(restaurants: DataFrame) -> DataFrame:
    return restaurants.filter("camis IS NOT NULL").withColumns(
        {
            "phone": phone_key("phone"),
            "address": address_key("building", "street", "zipcode"),
        }
    )


def find_linked_groups(restaurants: DataFrame) -> DataFrame:
    """Find connected components of restaurants linked by a shared phone number or address."""
    members = materialize(
        _with_contact_keys(restaurants).select("camis", "grade", "phone", "address")
    )
    contacts = members.selectExpr(
        "camis AS a", "explode(array(phone, address)) AS contact"
    )
    contacts = contacts.filter("contact IS NOT NULL")
    # Linking to one representative per contact connects its restaurants with one edge each.
    representatives = contacts.groupBy("contact").agg(
        expr("min(a) AS b"), expr("count(*) AS holders")
    )
    edges = lookup_join(
        contacts,
        materialize(representatives.filter("holders > 1")),
        ["contact"],
        "inner",
    )
    components = with_component(members.select("camis", "grade"), "camis", edges)
    sizes = components.groupBy("component").agg(
        expr("count(*) AS group_size"),
        expr(f"count_if(grade IN {POOR_GRADES}) AS graded_b_or_c"),
    )
    return lookup_join(
        components, materialize(sizes), ["component"], "inner"
    ).selectExpr("camis", "component AS group_id", "group_size", "graded_b_or_c")


def find_similar_names(restaurants: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find near-duplicate names, returning one match per name."""
    names = materialize(count_names(restaurants).filter("len(name) >= 3"))
    return near_copies(names, threshold).join(names, "name")


@dataclass(frozen=True)
class MatchWeights:
    """Feature weights and the score threshold (``enough``) for matching two permits to one business.

    With the defaults, no single feature reaches the threshold. The same address indicates a
    reopening if the name is similar, or a rename if the phone matches. The same name and phone at
    another address is a relocation only if the old permit had ended; overlapping permits are
    treated as separate branches.
    """

    name: float = 4.0
    address: float = 3.0
    phone: float = 2.0
    cuisine: float = 0.5
    succession: float = 0.5
    side_by_side_elsewhere: float = -3.0
    enough: float = 5.0

    def __post_init__(self):
        if max(self.name, self.at_one_address) + self.succession >= self.enough:
            raise ValueError("neither a name nor an address alone may be enough")
        if self.name + self.address < self.enough:
            raise ValueError("the same name at the same address must be enough")

    @property
    def at_one_address(self) -> float:
        """Maximum score from an address match, including the cuisine weight."""
        return self.address + self.cuisine


def permits(restaurants: DataFrame, visits: DataFrame) -> DataFrame:
    """Materialize each permit's matching attributes and visit date range."""
    visit_stats = visits.groupBy("camis").agg(
        expr("min(inspection_date) AS first_visit"),
        expr("max(inspection_date) AS last_visit"),
        expr("count(*) AS visits"),
    )
    name_words = array_except(extract_words("dba"), lit(list(REGISTRATION_WORDS)))
    return materialize(
        _with_contact_keys(restaurants)
        .select(
            "camis", "dba", name_words.alias("words"), "cuisine", "phone", "address"
        )
        .join(visit_stats, "camis", "left")
    )


def _find_phone_candidate_pairs(
    permits: DataFrame, evidence: MatchWeights
) -> DataFrame:
    """Return candidate pairs that share a phone number rare enough to decide a match."""
    score_gap = (
        evidence.enough
        - evidence.succession
        - max(evidence.name, evidence.at_one_address)
    )
    eligible = permits.filter(
        col("sharing").between(2, _MAX_PERMITS_PER_PHONE * evidence.phone / score_gap)
    )
    join_sides = [
        eligible.selectExpr("phone", f"turn AS {side}") for side in ("one", "other")
    ]
    return join_sides[0].join(join_sides[1], "phone").drop("phone")


def _find_address_candidate_pairs(
    permits: DataFrame, evidence: MatchWeights
) -> DataFrame:
    """Return candidate pairs with potentially similar names, blocked by address or address and phone.

    Permits with the same blocking key, name and cuisine are linked through one representative.
    When compared with other permits they differ only in their dates, so the earliest-ending and
    latest-starting permits represent the group. These are joined on the rarest trigrams of their
    names (prefix filtering). Most permits have a unique address and skip trigram extraction.
    """
    group_keys = ["place", "name", "cuisine"]
    blocking_expr = f"stack(2, address, 0D, address || phone, {_MAX_PERMITS_PER_PHONE} / sharing) AS (place, line)"
    with_address = permits.filter("address IS NOT NULL")
    shared_addresses = materialize(
        with_address.groupBy("address").count().filter("count > 1").drop("count")
    )
    colocated = materialize(matching(with_address, shared_addresses, ["address"]))
    blocked = colocated.selectExpr("*", "array_join(words, ' ') AS name", blocking_expr)
    blocked = blocked.filter("place IS NOT NULL AND name <> ''")
    groups = materialize(
        blocked.groupBy(*group_keys, "line").agg(
            expr("min_by(turn, struct(last_visit, camis)) AS first_to_end"),
            expr("max(turn) AS last_to_begin"),
        )
    )
    exact_pairs = lookup_join(blocked, groups.drop("line"), group_keys, "inner").select(
        "turn", "first_to_end"
    )

    max_non_name_score = (
        evidence.at_one_address + evidence.succession + evidence.phone * col("line")
    )
    trigram_hashes = transform(
        trigrams(col("name")), lambda trigram: xxhash64("place", trigram)
    )
    tokenized = groups.withColumns(
        {"kind": monotonically_increasing_id(), "pieces": trigram_hashes}
    )
    tokenized = materialize(tokenized.drop(*group_keys))
    prefixes = rare_pieces(
        tokenized, "kind", (evidence.enough - max_non_name_score) / evidence.name - 1e-9
    )
    join_sides = [
        prefixes.selectExpr(
            "piece", f"array_distinct(array(first_to_end, last_to_begin)) {side}"
        )
        for side in ("one", "other")
    ]
    fuzzy_pairs = (
        lookup_join(*join_sides, ["piece"], "inner")
        .filter("one < other")
        .drop("piece")
        .distinct()
    )
    for side in fuzzy_pairs.columns:
        fuzzy_pairs = fuzzy_pairs.withColumn(side, explode(side))
    return fuzzy_pairs.union(exact_pairs)


def permit_links(
    permits: DataFrame, evidence: MatchWeights = MatchWeights()
) -> DataFrame:
    """Return matched pairs of an earlier permit ``a`` and a later permit ``b``, with their features.

    The pairs yield the same connected components as the full set of pairs meeting the threshold.
    """
    phone_counts = (
        permits.filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(expr("count(*) AS sharing"))
    )
    permits = lookup_join(
        permits, materialize(phone_counts.filter("sharing > 1")), ["phone"]
    )
    permits = permits.withColumn(
        "sharing", expr("nvl2(phone, coalesce(sharing, 1), NULL)")
    )
    permits = materialize(permits.withColumn("turn", struct("first_visit", "camis")))
    candidates = (
        _find_phone_candidate_pairs(permits, evidence)
        .union(_find_address_candidate_pairs(permits, evidence))
        .filter("one <> other")
        .selectExpr("least(one, other).camis AS a", "greatest(one, other).camis AS b")
        .distinct()
    )
    details = permits.selectExpr("camis", "struct(*) AS permit")
    pairs = lookup_join(
        materialize(candidates), details.toDF("a", "old"), ["a"], "inner"
    )
    old_name, new_name = (array_join(f"{side}.words", " ") for side in ("old", "new"))
    name_similarity = when(
        old_name != "", jaccard(trigrams(old_name), trigrams(new_name))
    )
    phone_rarity = f"{_MAX_PERMITS_PER_PHONE} / old.sharing"
    features = lookup_join(pairs, details.toDF("b", "new"), ["b"], "inner").select(
        "a",
        "b",
        coalesce(name_similarity, lit(0.0)).alias("name_similarity"),
        expr("(old.address = new.address) IS TRUE AS same_address"),
        expr(
            f"IF(old.phone = new.phone, least(1D, {phone_rarity}), 0D) AS phone_match"
        ),
        expr("(old.cuisine = new.cuisine) IS TRUE AS same_cuisine"),
        expr("(new.first_visit <= old.last_visit) IS NOT TRUE AS in_succession"),
    )
    match_score = expr(
        f"""{evidence.name} * name_similarity
          + {evidence.address} * int(same_address)
          + {evidence.phone} * phone_match
          + {evidence.cuisine} * int(same_address AND same_cuisine)
          + {evidence.succession} * int(in_succession)
          + {evidence.side_by_side_elsewhere} * int(NOT same_address AND NOT in_succession)"""
    )
    return features.withColumn("weight", match_score).filter(
        f"weight >= {evidence.enough}"
    )


def businesses(permits: DataFrame, links: DataFrame) -> DataFrame:
    """Map each permit to its business's ID (lowest permit ID), current permit, name and date range."""
    members = materialize(
        with_component(permits, "camis", links).withColumnRenamed(
            "component", "business_id"
        )
    )
    summaries = members.groupBy("business_id").agg(
        expr("count(*) AS permits"),
        expr(
            "max(struct(isnull(first_visit) AS unvisited, first_visit, camis, dba)) AS newest"
        ),
        expr("min(first_visit) AS first_visit"),
        expr("max(last_visit) AS last_visit"),
        expr("coalesce(sum(visits), 0) AS visits"),
    )
    summaries = materialize(summaries)
    return lookup_join(
        members.select("camis", "business_id"), summaries, ["business_id"]
    ).selectExpr(
        "camis",
        "business_id",
        "permits",
        "newest.camis AS current_camis",
        "newest.dba AS current_name",
        "first_visit",
        "last_visit",
        "visits",
    )


def business_histories(visits: DataFrame, businesses: DataFrame) -> DataFrame:
    """Combine visits across each business's permits into one history, numbered oldest first."""
    business_visits = materialize(
        visits.drop("visit_number", "days_since_previous").join(
            businesses.select("camis", "business_id"), "camis"
        )
    )
    return with_row_number(
        business_visits, ["business_id"], ["inspection_date", "camis"]
    )
