"""DataFrame operators of the warehouse: the sales build, marts, audits, order lifecycle and analytics."""
