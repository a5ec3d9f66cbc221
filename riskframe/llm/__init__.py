"""Corpus operators: de-duplication, archives, decontamination, scanning, packing and sharding."""
