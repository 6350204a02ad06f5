"""Reconciliation of shop payments with payment provider receipts."""
