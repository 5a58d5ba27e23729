"""Readers with explicit schemas for the packet feed and the supporting tables."""
