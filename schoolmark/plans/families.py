"""Group districts into connected components based on shared schools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.operators.filters import drop_missing
from schoolmark.operators.graph import connected_components
from schoolmark.operators.joins import lookup
from schoolmark.operators.reshape import union_all
from schoolmark.session import cut_lineage


def linked_districts(school_ratings: DataFrame) -> DataFrame:
    """Assign each district to a family of districts connected by shared school codes, directly or transitively.

    Each school belongs to exactly one family, so family totals do not double-count schools.
    """
    school_districts = drop_missing(
        school_ratings, ["school_number", "district_number"]
    ).select("school_number", F.col("district_number").alias("district_code"))
    schools = school_districts.groupBy("school_number").agg(
        F.min("district_code").alias("home"),
        (F.min("district_code") < F.max("district_code")).alias("is_shared"),
    )
    # Link each of a school's districts to its minimum district code to connect them without generating all pairs.
    edges = lookup(
        school_districts, schools.where("is_shared"), ["school_number"]
    ).select("district_code", "home")
    components = connected_components(edges).withColumnRenamed("node", "district_code")

    home_districts = schools.select(
        F.col("home").alias("district_code"), "school_number"
    )
    districts = (
        union_all([school_districts.select("district_code"), home_districts])
        .groupBy("district_code")
        .agg(F.count("school_number").alias("home_schools"))
        .join(components, "district_code", "left")
        .withColumn("component", F.coalesce("component", "district_code"))
        .transform(cut_lineage)
    )
    families = districts.groupBy("component").agg(
        F.min("district_code").alias("family_code"),
        F.count("*").alias("family_districts"),
        F.sum("home_schools").alias("family_schools"),
    )
    return lookup(districts, families, ["component"]).drop("component", "home_schools")
