"""Readers for the raw ERP exports and the routing sheet."""
