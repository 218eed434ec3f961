"""Quality checks on staged data. They report what a load would reject or distort, and never raise."""
