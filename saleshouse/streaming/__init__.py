"""Structured Streaming forms of the warehouse's continuous jobs: placing
orders as requests arrive, stamping deliveries as status changes arrive,
keeping the sales table fresh on a cadence, and live event-time counts."""
