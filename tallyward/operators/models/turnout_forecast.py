"""Forecast precinct turnout with a model fitted using only grouped aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, lit, regexp_replace

from tallyward.operators.analysis.turnout import election_years, precinct_turnout
from tallyward.operators.common.relational import lookup
from tallyward.runtime import materialize
from tallyward.schemas import ELECTION_PRECINCT_KEY

# Half-life, in years, of an election's weight in the precinct effect.
PRECINCT_EFFECT_HALF_LIFE = 8
# Each effect is shrunk towards zero by this many pseudo-observations of zero effect.
SHRINKAGE = 0.3


def forecast_turnout(results: DataFrame, elections: DataFrame) -> DataFrame:
    """Return actual and predicted precinct turnout for the latest year, using a model fitted on earlier years.

    The log-odds of turnout are modeled as an intercept plus an election type effect plus a precinct effect.
    The election type is its label without the year. Turnouts outside (0, 1) are excluded from training.
    """
    election_types = elections.select(
        "election_key", regexp_replace("label", r"\A[0-9]+ ", "").alias("kind")
    )
    years = election_years(results).withColumn(
        "election_key", col("election_id").cast("string")
    )
    election_metadata = years.join(election_types, "election_key", "left").drop(
        "election_key"
    )
    turnouts = materialize(
        lookup(precinct_turnout(results), election_metadata, ["election_id"], "inner")
    )
    target_year = lit(turnouts.agg(F.max("year")).first()[0]).cast("int")

    log_odds = expr("ln(turnout / (1 - turnout))")
    training = turnouts.filter(col("year") < target_year).filter(
        "turnout > 0 and turnout < 1"
    )
    intercept = training.agg(avg(log_odds)).first()[0] or 0.0

    type_effect = F.sum(log_odds - intercept) / (count("*") + SHRINKAGE)
    type_effects = training.groupBy("kind").agg(type_effect.alias("kind_effect"))

    weight = F.pow(0.5, (target_year - col("year")) / PRECINCT_EFFECT_HALF_LIFE)
    precinct_effect = F.sum(weight * (log_odds - intercept - col("kind_effect"))) / (
        F.sum(weight) + SHRINKAGE
    )
    precinct_effects = (
        lookup(training, type_effects, ["kind"])
        .groupBy("precinct_id")
        .agg(precinct_effect.alias("habit"))
    )

    holdout = lookup(
        turnouts.filter(col("year") == target_year), type_effects, ["kind"]
    )
    predicted_log_odds = intercept + expr(
        "coalesce(kind_effect, 0) + coalesce(habit, 0)"
    )
    return lookup(holdout, precinct_effects, ["precinct_id"]).select(
        *ELECTION_PRECINCT_KEY,
        col("turnout").alias("actual_turnout"),
        (1 / (1 + exp(-predicted_log_odds))).alias("predicted_turnout"),
    )
