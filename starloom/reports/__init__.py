"""Business reports over the feeds: sales, customers, fulfilment, pricing and basket analysis."""
