"""Restaurant sales and loyalty scheme analytics.

Each row of ``sales`` is one item sold, so duplicate rows are all counted. Sales without a guest
card are grouped under a null customer ID. Names and IDs are matched exactly, and products with
the same name are aggregated together.

Each analysis names its input after the minimum enrichment it needs from :mod:`.purchases`:

* ``items``: sales joined to the menu, from ``join_menu``.
* ``purchases``: items plus membership columns, from ``with_membership``.
* ``history``: purchases plus rank columns, from ``build_purchase_history``.
"""

from countinghouse.sources.schemas import DINER_SALES, MEMBERS, MENU

BUSINESS = "diner"
INPUTS = (DINER_SALES, MEMBERS, MENU)
