"""Sinks: persisted tables, reports and the outbox for outgoing requests."""
