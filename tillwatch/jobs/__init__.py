"""Batch jobs that read and write a store. Each is safe to rerun if interrupted at any point."""
