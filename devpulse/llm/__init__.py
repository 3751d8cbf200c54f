"""Preparation of training corpora: filtering, de-duplication, packing and audits."""
