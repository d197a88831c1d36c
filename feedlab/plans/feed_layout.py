"""The feed log's record layouts: field names by position, per record type.

Lines are ``^``-separated; position 0 is the batch number (yyyyMMdd) and
position 1 the record type: 1 label, 2 user snapshot, 3 item snapshot.
"""

# Label record, 9 fields, in line order.
LABEL_FIELDS = ["batchNo", "logType", "label", "userId", "itemId", "itemDataType",
                "userRequestTime", "itemAlgSource", "userIP"]

# User snapshot, 26 fields, in line order.
USER_FIELDS = ["batchNo", "logType", "userId", "userOt", "userOs", "userApn", "userMode", "userCity",
               "userMarr", "userGest", "userAge", "userBage", "userAppV", "userCliN_Inc", "userShoN_Inc",
               "userColN", "userRevi", "userRepN", "userShare", "userLireN", "userVreN", "userTotalTime",
               "userView2BottomTimes", "userEffTimes", "userUa", "userHList"]

# Item snapshot, 32 fields, in line order.
ITEM_FIELDS = ["batchNo", "logType", "itemId", "itemDataType", "itemTexL", "itemKwN", "itemTitL", "itemTwN",
               "itemImgN", "itemSubT", "itemSour", "itemCreT", "itemAuthor", "itemTtP", "itemKtW",
               "itemCliN_Inc", "itemShoN_Inc", "itemRevi", "itemColN", "itemShare", "itemVreN", "itemLireN",
               "itemRepN", "itemEffUsers", "itemView2BottomTimes", "itemTotalTime", "itemKtW2", "itemTag1",
               "itemTag2", "itemTag3", "itemKs1", "itemKs2"]

# Field counts accepted per record type.
FIELD_COUNTS = {"1": len(LABEL_FIELDS), "2": len(USER_FIELDS), "3": len(ITEM_FIELDS)}

# Wide layout: field counts per record type, and the label record's names.
WIDE_FIELD_COUNTS = {"1": 11, "2": 114, "3": 162}
WIDE_LABEL_FIELDS = ["batchNo", "logType", "label", "userId", "itemId", "itemDataType", "userRequestTime",
                     "userDayOrNight", "itemAlgSource", "userIP", "itemFloor"]

# Counters of wide snapshots, to the end of the line: each measure over all day windows, then each over all hour windows.
WIDE_USER_MEASURES = ["clicks", "impressions", "clickRate", "effectiveReads", "readsToEnd", "totalTime", "meanTime",
                      "effectiveReadRate", "readToEndRate"]
WIDE_ITEM_MEASURES = ["clicks", "clickUsers", "impressions", "shownUsers", "clickRate", "userClickRate", "reads",
                      "effectiveReads", "effectiveReaders", "readsToEnd", "totalTime", "meanTime", "finishRate",
                      "readRate", "effectiveReadRate", "effectiveReaderRate", "readToEndRate"]
WIDE_USER_DAYS, WIDE_ITEM_DAYS, WIDE_HOURS = [1, 2, 3, 5, 7], [1, 3, 7], [1, 2, 6, 12]

# Columns binned by quantile splits and encoded into user_feature / item_feature, in order.
USER_BINNED = ["userRequestTime", "userOs", "userApn", "userUa", "userMode", "userCityLevel", "userMarr",
               "userAge", "userBage", "userAppV", "userCliN_Inc", "userShoN_Inc", "userBotActCt",
               "userTotalTime", "userView2BottomTimes", "userEffTimes"]
ITEM_BINNED = ["itemAlgSource", "itemTexL", "itemKwN", "itemTitL", "itemTwN", "itemImgN", "itemSubT", "itemSour",
               "itemAuthorScore", "itemCreT", "itemCliN_Inc", "itemShoN_Inc", "itemRevi", "itemColN", "itemShare",
               "itemVreN", "itemLireN", "itemEffUsers", "itemView2BottomTimes", "itemTotalTime"]

# Interaction counters summed into userBotActCt: favourites, comments, shares, comment likes, comment views.
ACTIVITY_FIELDS = ["userColN", "userRevi", "userShare", "userLireN", "userVreN"]

# Parts of one history entry item_type_category_keyword_keyword2_tag1_tag2_tag3_ks1_ks2.
HISTORY_PARTS = ["item", "type", "category", "keyword", "keyword2", "tag1", "tag2", "tag3", "ks1", "ks2"]

# Article sequences: (vocabulary field, item column, history part).
ARTICLE_SEQUENCES = [("itemId", "item_id", "item"), ("itemKtW", "itemKtW", "keyword"),
                     ("itemTag1", "itemTag1", "tag1"), ("itemTag2", "itemTag2", "tag2"),
                     ("itemTag3", "itemTag3", "tag3"), ("itemKs1", "itemKs1", "ks1"), ("itemKs2", "itemKs2", "ks2")]
ARTICLE_HISTORY_NAMES = ["userItemHistory", "userKeywordHistory", "userTag1History", "userTag2History",
                         "userTag3History", "userKs1History", "userKs2History"]

# Video sequences: (vocabulary field, item column, history part), sharing one index space per field.
VIDEO_SEQUENCES = [("category", "itemTtP", "category"), ("keyword", "itemKtW", "keyword"),
                   ("keyword2", "itemKtW2", "keyword2"), ("tag1", "itemTag1", "tag1"), ("tag2", "itemTag2", "tag2"),
                   ("tag3", "itemTag3", "tag3"), ("ks1", "itemKs1", "ks1"), ("ks2", "itemKs2", "ks2")]
VIDEO_HISTORY_NAMES = ["userCateHistory", "userKeywordHistory", "userKeyword2History", "userTag1History",
                       "userTag2History", "userTag3History", "userKs1History", "userKs2History"]
