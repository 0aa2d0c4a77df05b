"""Trial, upgrade and churn analytics for a subscription service.

Each row of the subscription log sets a customer's plan until their next row. The denominator of
every percentage is the number of distinct customers in the log, even those with incomplete rows.
"""

from countinghouse.sources.schemas import SUBSCRIPTIONS

BUSINESS = "subscriptions"
INPUTS = (SUBSCRIPTIONS,)
