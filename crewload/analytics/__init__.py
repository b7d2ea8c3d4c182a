"""DataFrame transformations for workforce planning analytics beyond the weekly report."""
