"""Preparation of text corpora for language-model training.

Thirteen operators (vector search, url filtering, language identification, personal data,
source mixing, benchmark decontamination, main-text extraction, license scans, toxicity,
near duplicates, fill-in-the-middle texts, conversation repair and quality rules), each in a module of its own, and the jobs that apply them to the
stored tables in :mod:`shoprec.llm.jobs`.
"""
