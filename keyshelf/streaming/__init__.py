"""Continuous jobs: change streams, lookup request streams and landing folders."""
