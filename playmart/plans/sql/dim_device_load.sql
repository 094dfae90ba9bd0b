SELECT device_sk, devices.* FROM device_keys JOIN devices USING (device_id)
