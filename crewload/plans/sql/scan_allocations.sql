SELECT * FROM allocations
