"""Reports and audits over the warehouse tables."""
