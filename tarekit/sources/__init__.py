"""Readers for the landed topic and the device tables, and the warehouse store."""
