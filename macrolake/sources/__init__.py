"""Inputs of the lake: raw tables, landed calendar documents, price files, downloads, the registry."""
