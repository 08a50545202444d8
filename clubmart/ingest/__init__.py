"""Ingest raw feeds into typed tables and quarantine invalid rows."""

from clubmart.ingest.appointments import event_version_upsert
from clubmart.ingest.date_keys import date_key_quarantine
from clubmart.ingest.invoices import invoice_ingest
from clubmart.ingest.terms import agreement_terms_history

__all__ = [
    "agreement_terms_history",
    "date_key_quarantine",
    "event_version_upsert",
    "invoice_ingest",
]
