-- include: plans/batch_medallion_refresh
