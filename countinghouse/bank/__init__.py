"""Analytics for a bank's ledger and the allocation of its customers to storage nodes.

Each row of ``ledger`` is one transaction. There is no transaction id, so identical rows are not
deduplicated. Each row of ``allocations`` assigns a customer to a node for a period. Node ids are
unique only within a region.
"""

from countinghouse.sources.schemas import CUSTOMER_NODES, CUSTOMER_TRANSACTIONS

BUSINESS = "bank"
INPUTS = (CUSTOMER_TRANSACTIONS, CUSTOMER_NODES)
