"""Named queries on markets and audiences: spelling, cost by day, keywords, and groups of users."""

from __future__ import annotations

from campaignkit.operators import daily, keywords, spellings
from campaignkit.operators import messages as msg
from campaignkit.operators.audiences import audience_clusters as clusters
from campaignkit.operators.cleaning import clean_window
from campaignkit.plans.campaign_queries import AS_OF, DAYS, campaigns
from campaignkit.schemas import DIMENSIONS
from campaignkit.session import run_dir
from campaignkit.sources.tables import overwritten, read_table


def audience_clusters(spark, tables_dir):
    """Five audiences with similar visit behaviour."""
    return clusters(read_table(spark, tables_dir, "user_interactions"))


def campaign_facts_standardized(spark, tables_dir):
    """The campaign facts with one spelling for every name and dimension value, written to a table of their own."""
    repaired = spellings.standardize(campaigns(spark, tables_dir), ["name", *DIMENSIONS])
    return overwritten(repaired, f"{run_dir(spark, 'standardized')}/campaign_rows")


def campaign_cost_spikes(spark, tables_dir):
    """Days on which a campaign cost more than three times its average of the 30 days before."""
    return daily.cost_spikes(campaigns(spark, tables_dir))


def campaign_totals_restatement(spark, tables_dir):
    """How each day's campaign totals grew as late facts arrived."""
    return daily.restated_totals(msg.decode_campaigns(read_table(spark, tables_dir, "campaign_messages")))


def keyword_competition(spark, tables_dir):
    """Keywords that several campaigns bid on in one country, and the one with the cheapest clicks."""
    return keywords.competition(clean_window(campaigns(spark, tables_dir), AS_OF, DAYS))


def search_phrase_performance(spark, tables_dir):
    """Totals for every word and two-word phrase inside the keywords."""
    return keywords.phrase_totals(clean_window(campaigns(spark, tables_dir), AS_OF, DAYS))
