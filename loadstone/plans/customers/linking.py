"""Link customer IDs that belong to the same party using shared contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.text import ascii_lower
from loadstone.operators.graph import connected_components
from loadstone.operators.skew import lookup_join
from loadstone.workspace import truncate_lineage

# A contact shared by more customers than this is treated as a data-entry placeholder.
MAX_CUSTOMERS_PER_CONTACT = 10


def link_by_contacts(
    customers: DataFrame, max_customers_per_contact: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Assign each ``custid`` to a group connected by shared email addresses and phone numbers."""
    email = F.struct(
        F.lit("email").alias("kind"), ascii_lower(F.trim("email")).alias("contact")
    )
    phone = F.struct(
        F.lit("phone").alias("kind"),
        F.regexp_replace("phone", "[^0-9]", "").alias("contact"),
    )
    exploded = customers.select("custid", F.inline(F.array(email, phone)))
    contacts = truncate_lineage(exploded.where(F.col("contact") != "").distinct())
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("custid").alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, max_customers_per_contact))
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "custid", "first_holder"
    )
    return assign_groups(customers, edges)


def assign_groups(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``custid`` with the minimum ID and size of its connected component in two-column ``edges``."""
    members = connected_components(edges).toDF("custid", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        customers.select("custid")
        .distinct()
        .join(
            lookup_join(members, group_sizes, ["group_id"], "inner"), "custid", "left"
        )
        .select(
            "custid",
            F.coalesce("group_id", "custid").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
