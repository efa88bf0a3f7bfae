-- Vendor records whose name contains "medical", ignoring case.
SELECT row_no, name FROM vendor_feed WHERE contains(lower(name), 'medical')
