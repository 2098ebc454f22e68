"""Marts, reports and the end-to-end job, written as DataFrame plans."""
