"""Analytics jobs beyond the standard reports. Each job's exact result is defined by its matching `.sql` file."""
